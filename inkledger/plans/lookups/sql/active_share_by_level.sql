SELECT dt, level,
       count(DISTINCT user_id) FILTER (user_active_state = 'yes') AS active_num,
       count(DISTINCT user_id) AS user_num,
       active_num / nullif(user_num, 0) AS share
FROM activity
GROUP BY dt, level
HAVING bool_or(user_active_state = 'yes')
