SELECT user_id, audit_status, level, mobile,
       min(dt) OVER publisher AS first_dt,
       max(dt) OVER publisher AS last_dt,
       max(dt) FILTER (user_active_state = 'yes') OVER publisher AS last_active_dt
FROM activity
WHERE user_id IS NOT NULL
WINDOW publisher AS (PARTITION BY user_id)
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY dt DESC, loaded_at DESC, audit_status DESC NULLS LAST, level DESC NULLS LAST,
             mobile DESC NULLS LAST
) = 1
