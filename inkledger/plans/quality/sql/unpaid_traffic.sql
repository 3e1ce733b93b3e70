SELECT user_id, dt, sum(pv)::BIGINT AS measured_pv, coalesce(sum(published_paper_num), 0)::BIGINT AS paper_num
FROM tiered_activity t
WHERE user_id IS NOT NULL AND audit_status = '3' AND fc_level IN ('a', 'b', 'c', 'd')
  AND NOT EXISTS (SELECT 1 FROM earnings e WHERE e.user_id = t.user_id AND e.dt = t.dt AND e.amount IS NOT NULL)
GROUP BY user_id, dt
HAVING sum(pv) > 0
