SELECT user_id, dt, sum(amount)::DECIMAL(28, 2) AS amount,
       strftime(strptime(dt, '%Y%m%d') - INTERVAL 7 DAY, '%Y%m%d') AS evidence_from,
       strftime(strptime(dt, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d') AS evidence_through
FROM penalties
GROUP BY user_id, dt
