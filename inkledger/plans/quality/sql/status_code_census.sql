WITH codes AS (
    SELECT 'activity' AS table_name, audit_status, user_id FROM activity
    UNION ALL SELECT 'tiered_activity', audit_status, user_id FROM tiered_activity
    UNION ALL SELECT 'qualified_activity', audit_status, user_id FROM qualified_activity
)
SELECT table_name, audit_status,
       count(*) AS row_count,
       count(DISTINCT user_id) AS user_count,
       CASE WHEN regexp_full_match(audit_status, ' *0*[1-7](\.0+)? *') THEN audit_status::DOUBLE::INT END
           AS reads_as,
       coalesce(audit_status <> reads_as::VARCHAR, false) AS is_variant
FROM codes
GROUP BY table_name, audit_status
