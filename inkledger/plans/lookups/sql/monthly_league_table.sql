SELECT *, row_number() OVER (PARTITION BY month_key ORDER BY amount DESC, user_id NULLS FIRST) AS position
FROM (SELECT dt[:6] AS month_key, user_id, sum(amount)::DECIMAL(28, 2) AS amount FROM earnings GROUP BY ALL)
WHERE amount > 0
