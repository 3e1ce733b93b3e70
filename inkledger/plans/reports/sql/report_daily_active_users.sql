SELECT dt,
       count(DISTINCT user_id) FILTER (user_active_state = 'yes') AS active_number,
       active_number / nullif(count(DISTINCT user_id), 0) AS active_ratio
FROM activity
WHERE audit_status = '3' AND dt BETWEEN '20181008' AND '20181015'
GROUP BY dt
HAVING bool_or(user_active_state = 'yes')
ORDER BY dt DESC
