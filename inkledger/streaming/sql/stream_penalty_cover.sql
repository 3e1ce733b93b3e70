WITH fines AS (
    SELECT user_id, dt, strftime(strptime(dt, '%Y%m%d') - INTERVAL 7 DAY, '%Y%m%d') AS first_dt,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS penalty_amount
    FROM penalties
    WHERE user_id IS NOT NULL
    GROUP BY user_id, dt
)
SELECT f.user_id, f.dt, penalty_amount,
       count(e.dt) AS earning_rows,
       coalesce(sum(e.amount), 0)::DECIMAL(28, 2) AS earned_amount,
       greatest(penalty_amount - earned_amount, 0)::DECIMAL(28, 2) AS uncovered_amount
FROM fines f
LEFT JOIN earnings e ON e.user_id = f.user_id AND e.dt BETWEEN f.first_dt AND f.dt
GROUP BY f.user_id, f.dt, penalty_amount
