WITH inputs AS (
    SELECT report, dt, strptime(dt, '%Y%m%d')::DATE AS day, loaded_at
    FROM (
        SELECT 'user_coverage' AS report, dt, loaded_at FROM tiered_activity
        UNION ALL SELECT 'publishing', dt, loaded_at FROM activity
        UNION ALL SELECT 'publishing', dt, loaded_at FROM qualified_activity
    )
), built AS (
    SELECT DISTINCT report, dt, day,
           CASE report WHEN 'publishing' THEN day - 7 ELSE date_trunc('month', day)::DATE END AS first_day
    FROM inputs
)
SELECT b.report, b.dt,
       count(*) AS missed_rows,
       count(DISTINCT i.dt) AS missed_days,
       max(i.loaded_at) AS rerun_after
FROM built b
JOIN inputs i ON i.report = b.report AND i.day BETWEEN b.first_day AND b.day
WHERE i.loaded_at::DATE > b.day + 1
GROUP BY b.report, b.dt
