SELECT dt, CASE WHEN amount < 0 THEN 'clawback' ELSE 'credit' END AS kind,
       count(*) AS row_count, sum(amount)::DECIMAL(28, 2) AS amount
FROM earnings
GROUP BY dt, kind
