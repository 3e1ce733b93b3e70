WITH approvals AS (
    SELECT user_id, min(dt) AS since
    FROM activity
    WHERE user_id IS NOT NULL AND audit_status = '3'
    GROUP BY user_id
), counts AS (
    SELECT d.dt,
           (SELECT count(*) FROM approvals WHERE since = d.dt) AS newly_approved,
           (SELECT count(*) FROM approvals WHERE since <= d.dt) AS approved_so_far,
           (SELECT count(DISTINCT user_id)
            FROM activity a
            JOIN approvals USING (user_id)
            WHERE a.dt = d.dt AND since <= a.dt AND user_active_state = 'yes') AS active_number
    FROM (SELECT DISTINCT dt FROM activity) d
)
SELECT *, active_number / nullif(approved_so_far, 0) AS active_ratio
FROM counts
