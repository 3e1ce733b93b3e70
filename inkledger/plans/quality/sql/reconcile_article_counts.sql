WITH a AS (SELECT user_id, dt, coalesce(sum(published_paper_num), 0) AS n FROM activity GROUP BY ALL),
     t AS (SELECT user_id, dt, coalesce(sum(published_paper_num), 0) AS n FROM tiered_activity GROUP BY ALL),
     q AS (
         SELECT user_id, dt, coalesce(sum(published_paper_num), 0) AS n FROM qualified_activity GROUP BY ALL
     )
SELECT user_id, dt,
       a.n::BIGINT AS activity_papers,
       t.n::BIGINT AS tiered_papers,
       q.n::BIGINT AS qualified_papers,
       CASE WHEN a.n IS NULL OR t.n IS NULL THEN 'missing' ELSE 'different' END AS problem
FROM a
FULL JOIN t USING (user_id, dt)
FULL JOIN q USING (user_id, dt)
WHERE user_id IS NOT NULL AND (a.n IS NULL OR t.n IS NULL OR a.n <> t.n OR a.n <> q.n)
