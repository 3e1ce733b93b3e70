WITH totals AS (
    SELECT user_id, dt, nullif(sum(pv), 0) AS views, sum(pc_pv) AS pc, sum(wap_pv) AS wap, sum(app_pv) AS app
    FROM earnings
    GROUP BY user_id, dt
), hundredths AS (
    SELECT user_id, dt,
           [sign(part) * sign(views) * ((abs(part) * 100000 // abs(views) + 5) // 10)
            FOR part IN [pc, wap, app]] AS shares
    FROM totals
), texts AS (
    SELECT user_id, dt,
           [CASE WHEN h < 0 THEN '-' ELSE '' END || abs(h) // 100 || '.'
                || regexp_replace(printf('%02d', (abs(h) % 100)::INT), '0$', '') || '%'
            FOR h IN shares] AS shares
    FROM hundredths
)
SELECT user_id, dt, shares[1] AS pc_share, shares[2] AS wap_share, shares[3] AS app_share
FROM texts
