SELECT dt,
       count(DISTINCT user_id) FILTER (user_active_state = 'yes') AS active_number,
       count(DISTINCT user_id) AS pass_number,
       active_number / nullif(pass_number, 0) AS active_ratio
FROM activity
WHERE audit_status = '3' AND dt BETWEEN '20181011' AND '20181015'
GROUP BY dt
HAVING bool_or(user_active_state = 'yes')
ORDER BY dt DESC
