WITH active AS (
    SELECT DISTINCT user_id, strptime(dt, '%Y%m%d')::DATE AS day
    FROM activity
    WHERE user_id IS NOT NULL AND audit_status = '3' AND user_active_state = 'yes'
), standing AS (
    SELECT d.dt,
           bool_or(a.day = d.day) AS today,
           bool_or(a.day = d.day - 1) AS yesterday,
           bool_or(a.day < d.day) AS ever_before
    FROM (SELECT DISTINCT dt, strptime(dt, '%Y%m%d')::DATE AS day FROM activity) d
    LEFT JOIN active a ON a.day <= d.day
    GROUP BY d.dt, a.user_id
)
SELECT dt,
       count(*) FILTER (today) AS active_number,
       count(*) FILTER (today AND NOT ever_before) AS first_time_number,
       count(*) FILTER (today AND yesterday) AS retained_number,
       count(*) FILTER (today AND ever_before AND NOT yesterday) AS returned_number,
       count(*) FILTER (yesterday AND NOT today) AS lapsed_number
FROM standing
GROUP BY dt
