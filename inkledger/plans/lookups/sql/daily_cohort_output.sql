WITH memberships AS (
    SELECT dt, user_id, published_paper_num AS papers,
           unnest(['dapan', 'self_dapan', 'self_head', 'non_qualified']) AS cohort,
           unnest([true, length(mobile) > 5, length(mobile) > 5 AND level IN (1, 2), audit_status IS NULL])
               AS belongs
    FROM activity
), cohorts AS (
    SELECT dt, cohort,
           sum(CASE WHEN belongs THEN papers ELSE 0 END)
               / nullif(count(DISTINCT user_id) FILTER (belongs), 0) AS per_head
    FROM memberships
    GROUP BY dt, cohort
)
SELECT dt,
       max(per_head) FILTER (cohort = 'dapan') AS dapan_average,
       max(per_head) FILTER (cohort = 'self_dapan') AS self_dapan_average,
       max(per_head) FILTER (cohort = 'self_head') AS self_head_average,
       max(per_head) FILTER (cohort = 'non_qualified') AS non_qualified_average
FROM cohorts
GROUP BY dt
