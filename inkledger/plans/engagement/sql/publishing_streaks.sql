WITH days AS (
    SELECT DISTINCT user_id, dt, strptime(dt, '%Y%m%d')::DATE AS day
    FROM activity
    WHERE user_id IS NOT NULL AND published_paper_num > 0
), starts AS (
    SELECT * FROM days d ANTI JOIN days p ON p.user_id = d.user_id AND p.day = d.day - 1
), streaks AS (
    SELECT d.user_id, s.dt AS first_dt, max(d.dt) AS last_dt, count(*) AS days
    FROM days d
    ASOF JOIN starts s ON s.user_id = d.user_id AND d.day >= s.day
    GROUP BY d.user_id, s.dt
)
SELECT user_id,
       sum(days)::BIGINT AS publishing_days,
       count(*) AS streak_num,
       max(days) AS longest_days,
       first(first_dt ORDER BY days DESC, first_dt) AS longest_start,
       coalesce(max(days) FILTER (last_dt = (SELECT max(dt) FROM activity)), 0) AS current_days
FROM streaks
GROUP BY user_id
