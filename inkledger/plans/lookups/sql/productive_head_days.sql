SELECT *
FROM activity
WHERE audit_status = '3' AND level IN (1, 2) AND user_active_state = 'yes' AND published_paper_num > 0
