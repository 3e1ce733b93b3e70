WITH totals AS (
    SELECT user_id, dt, strptime(dt, '%Y%m%d')::DATE AS day, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total
    FROM earnings
    GROUP BY user_id, dt
)
SELECT t.user_id, t.dt, t.total AS amount,
       list(h.total ORDER BY h.total)[(count(*) + 1) // 2] AS usual_amount,
       count(*)::INT AS history_days,
       (t.total - usual_amount)::DECIMAL(28, 2) AS excess_amount
FROM totals t
JOIN totals h ON h.user_id = t.user_id AND h.day BETWEEN t.day - 7 AND t.day - 1
GROUP BY t.user_id, t.dt, t.total
HAVING t.total >= 300 AND t.total >= 3 * usual_amount
