WITH statuses AS (
    SELECT user_id, dt, max(coalesce(audit_status, '0')) AS status
    FROM activity
    WHERE user_id IS NOT NULL AND (audit_status IS NULL OR regexp_full_match(audit_status, '[1-7]'))
    GROUP BY user_id, dt
), changes AS (
    SELECT dt, lag(status) OVER (PARTITION BY user_id ORDER BY dt) AS from_status, status AS to_status
    FROM statuses
    QUALIFY from_status <> to_status
)
SELECT dt, from_status, to_status,
       count(*) AS user_num,
       count(*) / sum(count(*)) OVER (PARTITION BY dt, from_status) AS share
FROM changes
GROUP BY dt, from_status, to_status
