SELECT dt,
       count(DISTINCT user_id) FILTER (audit_status = '3') AS as_text,
       count(DISTINCT user_id) FILTER (TRY_CAST(audit_status AS DOUBLE) = 3) AS as_number
FROM qualified_activity
GROUP BY dt
