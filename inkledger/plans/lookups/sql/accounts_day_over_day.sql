WITH days AS (
    SELECT passport, dt, sum(amount)::DECIMAL(28, 2) AS amount, sum(pv)::BIGINT AS pv
    FROM earnings
    GROUP BY passport, dt
)
SELECT t.*, y.amount AS previous_amount, y.pv AS previous_pv
FROM days t
JOIN days y
  ON y.passport = t.passport AND strptime(y.dt, '%Y%m%d') + INTERVAL 1 DAY = strptime(t.dt, '%Y%m%d')
