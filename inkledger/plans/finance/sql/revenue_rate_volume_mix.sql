WITH weekly AS (
    SELECT date_trunc('week', strptime(dt, '%Y%m%d'))::DATE AS week,
           CASE WHEN fc_level IN ('a', 'b', 'c', 'd') THEN fc_level ELSE 'other' END AS tier,
           coalesce(sum(amount), 0) AS amount, coalesce(sum(pv), 0) AS pv
    FROM earnings
    GROUP BY ALL
), paired AS (
    SELECT coalesce(c.week, p.week + 7) AS week, coalesce(c.tier, p.tier) AS tier,
           coalesce(p.amount, 0) AS earlier, coalesce(c.amount, 0) AS later, p.pv AS earlier_pv, c.pv AS later_pv,
           coalesce(p.pv > 0 AND c.pv IS NOT NULL, false) AS continues
    FROM weekly c
    FULL JOIN weekly p ON p.tier = c.tier AND p.week + 7 = c.week
), compared AS (
    SELECT *,
           earlier::DOUBLE * (sum(later_pv) OVER same_kind / sum(earlier_pv) OVER same_kind) AS at_old_mix,
           earlier::DOUBLE * (later_pv / earlier_pv) AS at_old_rate
    FROM paired
    WHERE week > (SELECT min(week) FROM weekly) AND week <= (SELECT max(week) FROM weekly)
    WINDOW same_kind AS (PARTITION BY week, continues)
)
SELECT strftime(week, '%Y%m%d') AS week_start, tier,
       earlier::DECIMAL(28, 2) AS previous_amount,
       later::DECIMAL(28, 2) AS current_amount,
       if(continues, at_old_mix - earlier, 0) AS volume_effect,
       if(continues, at_old_rate - at_old_mix, 0) AS mix_effect,
       if(continues, later - at_old_rate, 0) AS rate_effect,
       if(continues, 0, (later - earlier)::DOUBLE) AS entry_exit_effect
FROM compared
