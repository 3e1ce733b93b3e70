WITH inputs AS (
    SELECT *, strptime(dt, '%Y%m%d')::DATE AS day
    FROM (
        SELECT 'user_coverage' AS report, dt, loaded_at,
               CASE WHEN audit_status IS NOT NULL OR level IN (1, 2) THEN [audit_status] END AS stored_as
        FROM tiered_activity
        UNION ALL SELECT 'publishing', dt, loaded_at, [] FROM activity
        UNION ALL SELECT 'publishing', dt, loaded_at, [] FROM qualified_activity
    )
), built AS (
    SELECT DISTINCT report, dt, day,
           CASE report WHEN 'publishing' THEN day - 7 ELSE date_trunc('month', day)::DATE END AS first_day
    FROM inputs
)
SELECT b.report, b.dt,
       count(*) FILTER (i.loaded_at::DATE > b.day + 1) AS missed_rows,
       count(DISTINCT stored_as) AS row_count
FROM built b
JOIN inputs i ON i.report = b.report AND i.day BETWEEN b.first_day AND b.day
GROUP BY b.report, b.dt
HAVING missed_rows > 0
