WITH paid AS (
    SELECT user_id, dt, sum(amount)::DECIMAL(28, 2) AS earned,
           (SELECT max(a.dt) FROM activity a WHERE a.user_id = e.user_id AND a.dt <= e.dt) AS status_dt
    FROM earnings e
    WHERE user_id IS NOT NULL
    GROUP BY user_id, dt
    HAVING earned > 0
)
SELECT p.user_id, p.dt, p.earned AS amount, p.status_dt, max(a.audit_status) AS audit_status
FROM paid p
LEFT JOIN activity a ON a.user_id = p.user_id AND a.dt = p.status_dt
GROUP BY ALL
HAVING count(*) FILTER (a.audit_status = '3') = 0
