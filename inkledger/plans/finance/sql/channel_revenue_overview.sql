WITH publishers AS (
    SELECT dt, mp_channel_id_desc, sum(amount) AS earned,
           sum(amount) FILTER (fc_level = 'a') AS a, sum(amount) FILTER (fc_level = 'b') AS b,
           sum(amount) FILTER (fc_level = 'c') AS c, sum(amount) FILTER (fc_level = 'd') AS d,
           row_number() OVER (PARTITION BY dt, mp_channel_id_desc ORDER BY earned DESC NULLS LAST) AS place
    FROM earnings
    GROUP BY dt, mp_channel_id_desc, user_id
)
SELECT dt, mp_channel_id_desc,
       sum(earned)::DECIMAL(28, 2) AS total_amount,
       coalesce(sum(COLUMNS('^([abcd])$')), 0)::DECIMAL(28, 2) AS "\1_amount",
       count(*) FILTER (earned > 0) AS earner_num,
       (sum(earned) FILTER (earned > 0 AND place <= 10))::DECIMAL(28, 2) AS top10_amount,
       top10_amount / nullif(total_amount, 0) AS top10_amount_ratio
FROM publishers
GROUP BY dt, mp_channel_id_desc
HAVING max(earned) > 0
