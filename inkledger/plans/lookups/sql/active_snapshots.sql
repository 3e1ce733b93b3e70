SELECT dt, fc_level, count(user_id) FILTER (user_active_state = 'yes') AS active_rows
FROM tiered_activity
GROUP BY dt, fc_level
