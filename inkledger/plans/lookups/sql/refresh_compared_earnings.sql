SELECT user_id, count(*) AS row_count, sum(amount)::DECIMAL(28, 2) AS amount, dt
FROM earnings
WHERE dt IN ('20181015', '20181008')
GROUP BY user_id, dt
