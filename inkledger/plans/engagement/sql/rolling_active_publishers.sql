WITH dated AS (SELECT *, strptime(dt, '%Y%m%d')::DATE AS day FROM activity),
     active AS (SELECT DISTINCT user_id, day FROM dated WHERE user_active_state = 'yes')
SELECT d.dt,
       count(DISTINCT user_id) FILTER (a.day = d.day) AS day_users,
       count(DISTINCT user_id) FILTER (a.day >= d.day - 7) AS week_users,
       count(DISTINCT user_id) AS month_users,
       day_users / nullif(month_users, 0) AS stickiness
FROM (SELECT DISTINCT dt, day FROM dated) d
LEFT JOIN active a ON a.day BETWEEN d.day - 29 AND d.day
GROUP BY d.dt
