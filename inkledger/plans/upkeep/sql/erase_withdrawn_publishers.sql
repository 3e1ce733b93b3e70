WITH withdrawn AS (
    SELECT user_id
    FROM user_stat q
    WHERE user_id IS NOT NULL AND if_quit = 1
      AND NOT EXISTS (FROM user_stat a WHERE a.user_id = q.user_id AND a.if_apply = 1 AND a.dt > q.dt)
), history AS (
    SELECT 'earnings' AS table_name, dt, user_id, passport AS identifier, passport <> '' AS identifies,
           coalesce(user_name, passport, home_page) IS NOT NULL AS personal
    FROM earnings
    UNION ALL
    SELECT 'activity', dt, user_id, mobile, length(mobile) > 5, mobile IS NOT NULL FROM activity
), held AS (
    SELECT DISTINCT table_name, identifier, true AS is_held
    FROM history
    WHERE identifies AND user_id IN (FROM withdrawn)
), marked AS (
    SELECT *, CASE WHEN user_id IS NULL THEN is_held IS NOT NULL ELSE user_id IN (FROM withdrawn) END AS erased
    FROM history
    LEFT JOIN held USING (table_name, identifier)
)
SELECT table_name, dt,
       count(*) AS row_count,
       count(*) FILTER (personal AND erased) AS changed_rows,
       count(*) FILTER (personal AND NOT erased) AS personal_rows,
       count(DISTINCT identifier) FILTER (NOT erased) AS identifier_num
FROM marked
GROUP BY table_name, dt
