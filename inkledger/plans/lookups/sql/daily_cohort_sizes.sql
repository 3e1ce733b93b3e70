SELECT dt,
       count(DISTINCT user_id) AS dapan_user_num,
       count(DISTINCT user_id) FILTER (length(mobile) > 5) AS self_dapan_user_num,
       count(DISTINCT user_id) FILTER (length(mobile) > 5 AND level IN (1, 2)) AS self_head_user_num,
       count(DISTINCT user_id) FILTER (audit_status IS NULL) AS non_qualified_user_num
FROM activity
GROUP BY dt
