WITH statuses AS (
    SELECT user_id, dt, max(coalesce(audit_status, '0')) AS status
    FROM activity
    WHERE user_id IS NOT NULL AND (audit_status IS NULL OR regexp_full_match(audit_status, '[1-7]'))
    GROUP BY user_id, dt
), changes AS (
    SELECT *
    FROM statuses
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY user_id ORDER BY dt)
), periods AS (
    SELECT user_id, status AS audit_status, dt AS valid_from,
           lead(dt) OVER (PARTITION BY user_id ORDER BY dt) AS valid_to
    FROM changes
)
SELECT p.*, count(*) AS days_seen
FROM periods p
JOIN statuses s ON s.user_id = p.user_id
WHERE s.dt >= valid_from AND (valid_to IS NULL OR s.dt < valid_to)
GROUP BY ALL
