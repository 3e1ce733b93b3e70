WITH fines AS (
    SELECT *, strptime(dt, '%Y%m%d')::DATE AS day FROM penalties WHERE user_id IS NOT NULL
), starts AS (
    SELECT DISTINCT f.user_id, f.dt
    FROM fines f
    ANTI JOIN fines p ON p.user_id = f.user_id AND p.day BETWEEN f.day - 7 AND f.day - 1
)
SELECT f.user_id, s.dt AS first_dt,
       max(f.dt) AS last_dt,
       count(*) AS penalty_rows,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS penalty_amount
FROM fines f
ASOF JOIN starts s ON s.user_id = f.user_id AND f.dt >= s.dt
GROUP BY f.user_id, s.dt
