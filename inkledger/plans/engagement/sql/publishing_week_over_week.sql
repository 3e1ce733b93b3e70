WITH memberships AS (
    SELECT date_trunc('week', strptime(dt, '%Y%m%d'))::DATE AS week, user_id, published_paper_num,
           unnest(['dapan', 'self_dapan', 'self_head', 'non_qualified']) AS cohort,
           unnest([true, length(mobile) > 5, length(mobile) > 5 AND level IN (1, 2), audit_status IS NULL])
               AS belongs
    FROM activity
), weeks AS (
    SELECT week, cohort,
           coalesce(sum(published_paper_num) FILTER (belongs), 0)::BIGINT AS papers,
           count(DISTINCT user_id) FILTER (belongs) AS users
    FROM memberships
    GROUP BY week, cohort
)
SELECT strftime(w.week, '%Y%m%d') AS week_start, w.cohort, w.papers AS paper_num, w.users AS user_num,
       p.papers AS previous_paper_num,
       w.papers - p.papers AS paper_change,
       paper_change / nullif(p.papers, 0) AS change_ratio
FROM weeks w
LEFT JOIN weeks p ON p.cohort = w.cohort AND p.week = w.week - 7
