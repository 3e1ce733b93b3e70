WITH RECURSIVE statuses AS (
    SELECT user_id, dt, max(coalesce(audit_status, '0')) AS status
    FROM activity
    WHERE user_id IS NOT NULL AND (audit_status IS NULL OR regexp_full_match(audit_status, '[1-7]'))
    GROUP BY user_id, dt
), rates AS (
    SELECT a.status, b.status AS next_status, count(*) / sum(count(*)) OVER (PARTITION BY a.status) AS rate
    FROM statuses a
    JOIN statuses b
      ON b.user_id = a.user_id AND strptime(b.dt, '%Y%m%d') = strptime(a.dt, '%Y%m%d') + INTERVAL 1 DAY
    GROUP BY a.status, b.status
), mix AS (
    SELECT 0 AS days_ahead, status, count(*)::DOUBLE AS users
    FROM statuses
    WHERE dt = (SELECT max(dt) FROM statuses)
    GROUP BY status
    UNION ALL
    SELECT days_ahead + 1, coalesce(next_status, status), sum(users * coalesce(rate, 1))
    FROM mix
    LEFT JOIN rates USING (status)
    WHERE days_ahead < 90
    GROUP BY ALL
), expected AS (
    SELECT day::INT AS days_ahead, unnest(range(8))::VARCHAR AS status FROM range(1, 91) AS coming(day)
)
SELECT days_ahead, status AS audit_status, coalesce(users, 0) AS expected_users
FROM expected
LEFT JOIN mix USING (days_ahead, status)
