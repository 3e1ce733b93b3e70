WITH earners AS (
    SELECT dt, user_id, sum(amount)::DECIMAL(28, 2) AS amount FROM earnings GROUP BY dt, user_id
)
SELECT dt, user_id, amount,
       row_number() OVER richest_first AS position,
       sum(amount) OVER richest_first / sum(amount) OVER (PARTITION BY dt) AS cumulative_share
FROM earners
WHERE amount > 0
WINDOW richest_first AS (PARTITION BY dt ORDER BY amount DESC, user_id NULLS FIRST)
