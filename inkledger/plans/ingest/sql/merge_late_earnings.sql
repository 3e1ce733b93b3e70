SELECT user_id, dt,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
       coalesce(sum(pv), 0)::BIGINT AS pv,
       count(*) AS row_count,
       max(loaded_at) AS last_loaded_at,
       count(DISTINCT (loaded_at < '2018-10-16', loaded_at < '2018-10-23'))::INT AS load_count
FROM earnings
GROUP BY user_id, dt
