SELECT *
FROM (SELECT dt, sum(amount)::DECIMAL(28, 2) AS earned FROM earnings GROUP BY dt)
JOIN (SELECT dt, sum(amount)::DECIMAL(28, 2) AS fined FROM penalties GROUP BY dt) USING (dt)
