WITH approved AS (
    SELECT user_id, min(dt) AS approved_dt FROM user_stat WHERE user_id IS NOT NULL AND if_access = 1 GROUP BY user_id
), members AS (
    SELECT approved_dt[:6] AS month_key,
           date_diff('day', strptime(approved_dt, '%Y%m%d'),
                     strptime(coalesce(min(s.dt), (SELECT max(dt) FROM user_stat)), '%Y%m%d'))::INT AS tenure_days,
           CASE WHEN min(s.dt) FILTER (if_punish = 1) = min(s.dt) THEN 'removed'
                WHEN min(s.dt) IS NOT NULL THEN 'withdrew' END AS ending
    FROM approved a
    LEFT JOIN user_stat s ON s.user_id = a.user_id AND s.dt >= approved_dt AND (if_quit = 1 OR if_punish = 1)
    GROUP BY a.user_id, approved_dt
), steps AS (
    SELECT month_key, tenure_days,
           count(*) FILTER (ending = 'withdrew') AS withdrew_num,
           count(*) FILTER (ending = 'removed') AS removed_num,
           (SELECT count(*) FROM members o WHERE o.month_key = m.month_key AND o.tenure_days >= m.tenure_days)
               AS at_risk_num
    FROM members m
    GROUP BY month_key, tenure_days
)
SELECT *, product(1 - (withdrew_num + removed_num) / at_risk_num)
              OVER (PARTITION BY month_key ORDER BY tenure_days) AS staying_share
FROM steps
