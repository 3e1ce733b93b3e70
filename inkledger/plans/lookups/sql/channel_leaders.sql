SELECT *,
       row_number() OVER (PARTITION BY mp_channel_id_desc ORDER BY amount DESC, user_id NULLS FIRST)::INT
           AS position
FROM (SELECT mp_channel_id_desc, user_id, sum(amount)::DECIMAL(28, 2) AS amount FROM earnings GROUP BY ALL)
WHERE amount > 0
QUALIFY position <= 10
