WITH totals AS (
    SELECT passport, strptime(dt, '%Y%m%d')::DATE AS day, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total
    FROM earnings
    WHERE passport IS NOT NULL
    GROUP BY passport, dt
), compared AS (
    SELECT coalesce(t.passport, y.passport) AS passport,
           strftime(coalesce(t.day, y.day + 1), '%Y%m%d') AS dt,
           coalesce(t.total, 0) AS t_amount,
           coalesce(y.total, 0) AS y_amount,
           (t_amount - y_amount)::DECIMAL(28, 2) AS amount_change,
           CASE WHEN y.total IS NULL THEN 'appeared' WHEN t.total IS NULL THEN 'vanished'
                WHEN amount_change > 0 THEN 'rose' ELSE 'fell' END AS kind
    FROM totals t
    FULL JOIN totals y ON y.passport = t.passport AND y.day + 1 = t.day
)
SELECT *
FROM compared
WHERE abs(amount_change) >= 250
  AND dt > (SELECT min(dt) FROM earnings)
  AND dt <= (SELECT max(dt) FROM earnings)
