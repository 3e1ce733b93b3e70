SELECT coalesce(t.audit_status, '头部') AS audit_status,
       count(DISTINCT user_id) AS total_user_num,
       count(DISTINCT (user_id, level, t.dt))
           FILTER (user_id IS NOT NULL AND user_active_state = 'yes') / elapsed AS ad_active_num,
       sum(pv) / elapsed AS average_pv,
       sum(CASE fc_level WHEN 'a' THEN pv ELSE 0 END) / elapsed AS average_a_pv,
       sum(CASE fc_level WHEN 'b' THEN pv ELSE 0 END) / elapsed AS average_b_pv,
       sum(CASE fc_level WHEN 'c' THEN pv ELSE 0 END) / elapsed AS average_c_pv,
       sum(CASE fc_level WHEN 'd' THEN pv ELSE 0 END) / elapsed AS average_d_pv,
       sum(published_paper_num) / elapsed AS average_paper_num,
       sum(CASE fc_level WHEN 'a' THEN published_paper_num ELSE 0 END) / elapsed AS average_a_paper_num,
       sum(CASE fc_level WHEN 'b' THEN published_paper_num ELSE 0 END) / elapsed AS average_b_paper_num,
       sum(CASE fc_level WHEN 'c' THEN published_paper_num ELSE 0 END) / elapsed AS average_c_paper_num,
       sum(CASE fc_level WHEN 'd' THEN published_paper_num ELSE 0 END) / elapsed AS average_d_paper_num,
       r.dt
FROM (SELECT DISTINCT dt, dt[7:]::INT AS elapsed FROM tiered_activity) r
JOIN tiered_activity t ON t.dt[:6] = r.dt[:6] AND t.dt <= r.dt
WHERE t.audit_status IS NOT NULL OR level IN (1, 2)
GROUP BY r.dt, elapsed, t.audit_status
