WITH weeks AS (
    SELECT dt, strftime(strptime(dt, '%Y%m%d') - INTERVAL 7 DAY, '%Y%m%d') AS first_dt
    FROM (SELECT dt FROM activity UNION SELECT dt FROM qualified_activity)
), memberships AS (
    SELECT dt, user_id, published_paper_num AS papers,
           unnest(['dapan', 'self_dapan', 'self_head', 'non_qualified']) AS cohort,
           unnest([true, length(mobile) > 5, length(mobile) > 5 AND level IN (1, 2), audit_status IS NULL])
               AS belongs
    FROM activity
    UNION ALL
    SELECT dt, user_id, published_paper_num,
           unnest(['qualified', 'pass', 'ilegal_drop']),
           unnest([true, TRY_CAST(audit_status AS DOUBLE) = 3, TRY_CAST(audit_status AS DOUBLE) = 7])
    FROM qualified_activity
), cohorts AS (
    SELECT w.dt, cohort,
           sum(CASE WHEN belongs THEN papers ELSE 0 END)::BIGINT AS total,
           (total / nullif(count(DISTINCT user_id) FILTER (belongs), 0))::FLOAT AS per_head
    FROM weeks w
    LEFT JOIN memberships m ON m.dt BETWEEN w.first_dt AND w.dt
    GROUP BY w.dt, cohort
)
SELECT max(total) FILTER (cohort = 'dapan') AS dapan_paper_num,
       max(total) FILTER (cohort = 'self_dapan') AS self_dapan_paper_num,
       max(total) FILTER (cohort = 'self_head') AS self_head_paper_num,
       max(per_head) FILTER (cohort = 'dapan') AS average_dapan_paper_num,
       max(per_head) FILTER (cohort = 'self_dapan') AS average_self_dapan_paper_num,
       max(per_head) FILTER (cohort = 'self_head') AS average_self_head_paper_num,
       max(per_head) FILTER (cohort = 'qualified') AS average_qualified_paper_num,
       max(per_head) FILTER (cohort = 'pass') AS average_pass_paper_num,
       coalesce(max(per_head) FILTER (cohort = 'ilegal_drop'), 0) AS average_ilegal_drop_paper_num,
       max(per_head) FILTER (cohort = 'non_qualified') AS average_non_qualified_paper_num,
       dt
FROM cohorts
GROUP BY dt
