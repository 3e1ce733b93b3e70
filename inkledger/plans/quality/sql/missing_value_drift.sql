WITH gaps AS (
    SELECT 'earnings' AS table_name, dt, COLUMNS(* EXCLUDE (dt, loaded_at)) IS NULL FROM earnings
    UNION ALL BY NAME
    SELECT 'user_stat' AS table_name, dt, COLUMNS(* EXCLUDE (dt, loaded_at)) IS NULL FROM user_stat
    UNION ALL BY NAME
    SELECT 'penalties' AS table_name, dt, COLUMNS(* EXCLUDE (dt, loaded_at)) IS NULL FROM penalties
    UNION ALL BY NAME
    SELECT 'activity' AS table_name, dt, COLUMNS(* EXCLUDE (dt, loaded_at)) IS NULL FROM activity
    UNION ALL BY NAME
    SELECT 'tiered_activity' AS table_name, dt, COLUMNS(* EXCLUDE (dt, loaded_at)) IS NULL FROM tiered_activity
    UNION ALL BY NAME
    SELECT 'qualified_activity' AS table_name, dt, COLUMNS(* EXCLUDE (dt, loaded_at)) IS NULL FROM qualified_activity
), days AS (
    SELECT table_name, column_name, dt, count(*) AS row_count, count(*) FILTER (is_missing) AS null_rows
    FROM (UNPIVOT gaps ON COLUMNS(* EXCLUDE (table_name, dt)) INTO NAME column_name VALUE is_missing)
    GROUP BY ALL
)
SELECT d.table_name, d.column_name, d.dt, d.null_rows,
       d.null_rows / d.row_count AS null_share,
       sum(e.null_rows) / sum(e.row_count) AS usual_share,
       coalesce(null_share - usual_share >= greatest(0.1, 2.5 / sqrt(d.row_count)), false) AS is_alert
FROM days d
LEFT JOIN days e ON e.table_name = d.table_name AND e.column_name = d.column_name
    AND date_diff('day', strptime(e.dt, '%Y%m%d'), strptime(d.dt, '%Y%m%d')) BETWEEN 1 AND 7
GROUP BY d.table_name, d.column_name, d.dt, d.null_rows, d.row_count
