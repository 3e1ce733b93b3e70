SELECT dt,
       coalesce(sum(amount) FILTER (delay <= 1), 0)::DECIMAL(28, 2) AS first_amount,
       coalesce(sum(amount) FILTER (delay <= 3), 0)::DECIMAL(28, 2) AS closed_amount,
       count(*) FILTER (delay <= 3) AS closed_rows,
       coalesce(sum(amount) FILTER (delay > 3), 0)::DECIMAL(28, 2) AS diverted_amount,
       count(*) FILTER (delay > 3) AS diverted_rows
FROM (SELECT *, loaded_at::DATE - strptime(dt, '%Y%m%d')::DATE AS delay FROM earnings)
GROUP BY dt
