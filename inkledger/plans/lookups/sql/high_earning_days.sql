SELECT user_id, dt, sum(e.amount)::DECIMAL(28, 2) AS amount
FROM earnings e
GROUP BY user_id, dt
HAVING sum(e.amount) >= 300
