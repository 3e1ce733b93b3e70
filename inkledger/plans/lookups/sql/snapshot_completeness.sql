SELECT dt,
       count(*) AS row_count,
       count(user_id) AS user_id_filled,
       count(audit_status) AS audit_status_filled,
       count(user_active_state) AS user_active_state_filled,
       count(level) AS level_filled,
       count(mobile) AS mobile_filled,
       count(published_paper_num) AS published_paper_num_filled
FROM activity
GROUP BY dt
