SELECT user_id, strftime(date_trunc('month', strptime(dt, '%Y%m%d')), '%Y%m%d') AS month_start,
       sum(amount)::DECIMAL(28, 2) AS amount, sum(pv)::BIGINT AS pv
FROM earnings
GROUP BY user_id, month_start
