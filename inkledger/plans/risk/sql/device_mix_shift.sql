WITH totals AS (
    SELECT user_id, dt, strptime(dt, '%Y%m%d')::DATE AS day,
           sum(amount)::DECIMAL(28, 2) AS earned,
           coalesce(sum(pv), 0) AS views,
           unnest(['pc', 'wap', 'app']) AS device,
           unnest([coalesce(sum(pc_pv), 0), coalesce(sum(wap_pv), 0), coalesce(sum(app_pv), 0)]) AS part
    FROM earnings
    GROUP BY user_id, dt
)
SELECT t.user_id, t.dt, t.device, t.earned AS amount,
       t.part / t.views AS share,
       sum(h.part) / sum(h.views) AS usual_share
FROM totals t
JOIN totals h ON h.user_id = t.user_id AND h.device = t.device AND h.day BETWEEN t.day - 7 AND t.day - 1
WHERE t.earned >= 300 AND t.views > 0
GROUP BY t.user_id, t.dt, t.device, t.earned, t.part, t.views
HAVING sum(h.views) > 0 AND 4 * t.part * sum(h.views) >= t.views * (4 * sum(h.part) + sum(h.views))
