SELECT s.user_id, s.dt AS apply_dt,
       min(a.dt) AS decision_dt,
       CASE WHEN decision_dt IS NULL THEN 'pending'
            WHEN decision_dt = min(a.dt) FILTER (audit_status = '3') THEN 'approved'
            ELSE 'rejected' END AS outcome,
       date_diff('day', strptime(s.dt, '%Y%m%d'), strptime(decision_dt, '%Y%m%d'))::INT AS wait_days
FROM user_stat s
LEFT JOIN activity a ON a.user_id = s.user_id AND a.dt > s.dt AND a.audit_status IN ('3', '4')
WHERE s.user_id IS NOT NULL AND s.if_apply = 1
GROUP BY s.user_id, s.dt
