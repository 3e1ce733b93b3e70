SELECT user_id, count(*) AS paid_days, max(total) AS best_amount, min(total) AS worst_amount
FROM (SELECT user_id, sum(amount)::DECIMAL(28, 2) AS total FROM earnings GROUP BY user_id, dt)
GROUP BY user_id
