SELECT dt, level, count(DISTINCT user_id) AS user_num FROM activity GROUP BY dt, level
