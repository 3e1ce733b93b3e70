WITH paid AS (
    SELECT user_id, dt, fc_level, coalesce(sum(pv), 0)::BIGINT AS paid_pv, coalesce(sum(amount), 0) AS amount
    FROM earnings
    GROUP BY ALL
), measured AS (
    SELECT user_id, dt, fc_level, coalesce(sum(pv), 0)::BIGINT AS measured_pv
    FROM tiered_activity
    GROUP BY ALL
)
SELECT user_id, dt, fc_level, paid_pv, measured_pv,
       paid_pv - coalesce(measured_pv, 0) AS excess_pv,
       amount::DECIMAL(28, 2) AS amount
FROM paid
LEFT JOIN measured USING (user_id, dt, fc_level)
WHERE user_id IS NOT NULL AND fc_level IN ('a', 'b', 'c', 'd') AND excess_pv > 0
