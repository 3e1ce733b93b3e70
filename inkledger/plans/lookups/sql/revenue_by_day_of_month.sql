SELECT dt[7:]::INT AS day_of_month, fc_level, count(DISTINCT dt) AS days,
       sum(amount)::DECIMAL(28, 2) AS amount
FROM earnings
GROUP BY day_of_month, fc_level
