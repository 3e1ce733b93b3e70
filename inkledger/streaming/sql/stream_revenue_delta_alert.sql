WITH totals AS (
    SELECT passport, dt, strptime(dt, '%Y%m%d')::DATE AS day,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total
    FROM earnings
    GROUP BY passport, dt
)
SELECT t.passport, t.dt, t.total AS t_amount, y.total AS y_amount,
       abs(t.total - y.total)::DECIMAL(28, 2) AS amount_sub
FROM totals t
JOIN totals y ON y.passport = t.passport AND y.day = t.day - 1
WHERE amount_sub >= 250
