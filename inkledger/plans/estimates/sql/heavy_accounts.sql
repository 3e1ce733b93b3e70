SELECT dt[:6] AS month_key, passport,
       sum(pv)::BIGINT AS pv_estimate,
       (sum(sum(pv)) OVER (PARTITION BY month_key))::BIGINT AS month_pv
FROM earnings
WHERE passport IS NOT NULL AND pv > 0
GROUP BY month_key, passport
QUALIFY pv_estimate >= 0.005 * month_pv
