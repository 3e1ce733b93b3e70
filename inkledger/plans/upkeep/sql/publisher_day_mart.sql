WITH facts AS (
    SELECT user_id, dt, amount AS earned, pv AS paid_pv FROM earnings
    UNION ALL BY NAME SELECT user_id, dt, if_apply = 1 AS applied FROM user_stat
    UNION ALL BY NAME SELECT user_id, dt, amount AS fined FROM penalties
    UNION ALL BY NAME SELECT user_id, dt, user_active_state = 'yes' AS active, published_paper_num FROM activity
    UNION ALL BY NAME SELECT user_id, dt, pv AS measured_pv FROM tiered_activity
    UNION ALL BY NAME SELECT user_id, dt, true AS qualified FROM qualified_activity
), days AS (
    SELECT user_id, dt,
           coalesce(bool_or(active), false) AS is_active,
           coalesce(bool_or(qualified), false) AS is_qualified,
           coalesce(bool_or(applied), false) AS applied,
           coalesce(sum(published_paper_num), 0)::BIGINT AS paper_num,
           coalesce(sum(measured_pv), 0)::BIGINT AS measured_pv,
           coalesce(sum(paid_pv), 0)::BIGINT AS paid_pv,
           coalesce(sum(earned), 0)::DECIMAL(28, 2) AS earned,
           coalesce(sum(fined), 0)::DECIMAL(28, 2) AS fined
    FROM facts
    GROUP BY user_id, dt
), statuses AS (
    SELECT user_id, dt, max(audit_status) AS audit_status FROM activity GROUP BY user_id, dt
), netted AS (
    SELECT *, (sum(earned - fined) OVER (PARTITION BY user_id, dt[:6] ORDER BY dt))::DECIMAL(28, 2) AS month_net
    FROM days
)
SELECT d.user_id, d.dt, s.dt AS status_dt, s.audit_status, d.* EXCLUDE (user_id, dt)
FROM netted d
LEFT JOIN statuses s ON s.user_id IS NOT DISTINCT FROM d.user_id AND s.dt <= d.dt
QUALIFY row_number() OVER (PARTITION BY d.user_id, d.dt ORDER BY s.dt DESC) = 1
