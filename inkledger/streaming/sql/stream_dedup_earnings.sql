SELECT dt,
       count(*) AS kept_rows,
       sum(copies - 1)::BIGINT AS dropped_rows,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS kept_amount,
       coalesce(sum(amount * (copies - 1)), 0)::DECIMAL(28, 2) AS dropped_amount
FROM (SELECT * EXCLUDE (loaded_at), count(*) AS copies FROM earnings GROUP BY ALL)
GROUP BY dt
