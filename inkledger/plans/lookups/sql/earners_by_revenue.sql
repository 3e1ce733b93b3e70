SELECT user_id, sum(amount)::DECIMAL(28, 2) AS amount
FROM earnings
GROUP BY user_id
ORDER BY 2 DESC NULLS LAST, user_id NULLS FIRST
