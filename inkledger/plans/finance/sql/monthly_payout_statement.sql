SELECT user_id, dt[:6] AS month_key,
       coalesce(sum(earned) FILTER (earned > 0), 0)::DECIMAL(28, 2) AS gross_amount,
       coalesce(sum(earned) FILTER (earned < 0), 0)::DECIMAL(28, 2) AS clawback_amount,
       coalesce(sum(fined), 0)::DECIMAL(28, 2) AS penalty_amount,
       (gross_amount + clawback_amount - penalty_amount)::DECIMAL(28, 2) AS net_amount,
       count(DISTINCT dt) FILTER (earned > 0) AS earning_days
FROM (
    SELECT user_id, dt, amount AS earned FROM earnings
    UNION ALL BY NAME
    SELECT user_id, dt, amount AS fined FROM penalties
)
GROUP BY user_id, month_key
