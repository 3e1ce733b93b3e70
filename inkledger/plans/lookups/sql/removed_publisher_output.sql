SELECT dt, level,
       count(DISTINCT user_id) FILTER (removed) AS removed_members,
       sum(CASE WHEN removed THEN published_paper_num ELSE 0 END)::BIGINT AS removed_total,
       CASE removed_members WHEN 0 THEN 0 ELSE removed_total / removed_members END AS removed_average
FROM (SELECT *, TRY_CAST(audit_status AS DOUBLE) = 7 AS removed FROM qualified_activity)
GROUP BY dt, level
