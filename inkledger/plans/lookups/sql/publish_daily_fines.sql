SELECT user_id, count(*) AS row_count, sum(amount)::DECIMAL(28, 2) AS amount, dt
FROM penalties
GROUP BY user_id, dt
