WITH applications AS (
    SELECT strptime(s.dt, '%Y%m%d')::DATE AS applied_on, strptime(min(a.dt), '%Y%m%d')::DATE AS decided_on
    FROM user_stat s
    LEFT JOIN activity a ON a.user_id = s.user_id AND a.dt > s.dt AND a.audit_status IN ('3', '4')
    WHERE s.user_id IS NOT NULL AND s.if_apply = 1
    GROUP BY s.user_id, s.dt
), calendar AS (
    SELECT unnest(generate_series(strptime(min(dt), '%Y%m%d'), strptime(max(dt), '%Y%m%d'), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT dt FROM user_stat UNION ALL SELECT dt FROM activity)
), queue AS (
    SELECT day, day - applied_on AS waited, decided_on IS DISTINCT FROM day AS is_open
    FROM calendar
    JOIN applications ON day BETWEEN applied_on AND coalesce(decided_on, DATE '9999-12-31')
)
SELECT strftime(day, '%Y%m%d') AS dt,
       count(*) FILTER (waited = 0) AS applied_num,
       count(*) FILTER (NOT is_open) AS decided_num,
       count(*) FILTER (is_open) AS open_num,
       avg(waited) FILTER (is_open) AS mean_open_days,
       (max(waited) FILTER (is_open))::INT AS longest_open_days
FROM queue
GROUP BY day
