WITH publishers AS (
    SELECT dt, sum(amount) AS earned,
           row_number() OVER (PARTITION BY dt ORDER BY earned DESC NULLS LAST) AS place
    FROM earnings
    GROUP BY dt, user_id
)
SELECT dt,
       sum(earned)::DECIMAL(28, 2) AS total,
       (sum(earned) FILTER (earned > 0 AND place <= 10))::DECIMAL(28, 2) AS top_total,
       top_total / nullif(total, 0) AS top_share
FROM publishers
GROUP BY dt
HAVING max(earned) > 0
