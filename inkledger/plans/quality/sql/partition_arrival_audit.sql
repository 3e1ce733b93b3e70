WITH arrived AS (
    SELECT 'earnings' AS table_name, * FROM earnings
    UNION ALL BY NAME SELECT 'user_stat' AS table_name, * FROM user_stat
    UNION ALL BY NAME SELECT 'penalties' AS table_name, * FROM penalties
    UNION ALL BY NAME SELECT 'activity' AS table_name, * FROM activity
    UNION ALL BY NAME SELECT 'tiered_activity' AS table_name, * FROM tiered_activity
    UNION ALL BY NAME SELECT 'qualified_activity' AS table_name, * FROM qualified_activity
), calendar AS (
    SELECT unnest(generate_series(strptime(min(dt), '%Y%m%d'), strptime(max(dt), '%Y%m%d'), INTERVAL 1 DAY))
               AS day
    FROM arrived
), expected AS (
    SELECT unnest(['earnings', 'user_stat', 'penalties', 'activity', 'tiered_activity', 'qualified_activity'])
               AS table_name,
           strftime(day, '%Y%m%d') AS dt
    FROM calendar
), different AS (
    SELECT table_name, dt, count(*) AS different_rows
    FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM arrived)
    GROUP BY table_name, dt
)
SELECT table_name, dt,
       count(loaded_at) AS row_count,
       count(*) FILTER (loaded_at::DATE > strptime(dt, '%Y%m%d')::DATE + 1) AS late_rows,
       count(loaded_at) - count(user_id) AS null_user_rows,
       count(loaded_at) - coalesce(max(different_rows), 0) AS repeated_rows,
       max(loaded_at) AS last_loaded_at
FROM expected
LEFT JOIN different USING (table_name, dt)
LEFT JOIN arrived USING (table_name, dt)
GROUP BY table_name, dt
