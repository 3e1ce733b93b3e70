WITH checks AS (
    SELECT dt, amount,
           unnest(['no_user', 'no_passport', 'unknown_tier', 'no_amount', 'bad_views',
                   'devices_exceed_total']) AS rule_name,
           unnest([user_id IS NULL,
                   coalesce(passport, '') = '',
                   coalesce(fc_level, '') NOT IN ('a', 'b', 'c', 'd'),
                   amount IS NULL,
                   NOT coalesce(pv >= 0 AND pc_pv >= 0 AND wap_pv >= 0 AND app_pv >= 0, false),
                   pc_pv::HUGEINT + wap_pv + app_pv > pv]) AS failed
    FROM earnings
)
SELECT dt, rule_name,
       count(*) FILTER (failed) AS failed_rows,
       failed_rows / count(*) AS failed_share,
       coalesce(sum(amount) FILTER (failed), 0)::DECIMAL(28, 2) AS failed_amount
FROM checks
GROUP BY dt, rule_name
