WITH status_labels(audit_status, row_label) AS (
    VALUES ('1', '本月未申请用户'),
           ('2', '本月待审核用户'),
           ('3', '本月通过用户'),
           ('4', '本月驳回用户'),
           ('5', '本月退出用户'),
           ('7', '本月违规退出用户'),
           ('头部', '本月无资格用户（1/2级)')
), coverage AS (
    SELECT row_label,
           count(DISTINCT user_id)::DOUBLE AS total_user_num,
           count(DISTINCT (user_id, level, dt))
               FILTER (user_id IS NOT NULL AND user_active_state = 'yes') / 14 AS ad_active_num,
           sum(pv) / 14 AS average_pv,
           sum(CASE fc_level WHEN 'a' THEN pv ELSE 0 END) / 14 AS average_a_pv,
           sum(CASE fc_level WHEN 'b' THEN pv ELSE 0 END) / 14 AS average_b_pv,
           sum(CASE fc_level WHEN 'c' THEN pv ELSE 0 END) / 14 AS average_c_pv,
           sum(CASE fc_level WHEN 'd' THEN pv ELSE 0 END) / 14 AS average_d_pv,
           sum(published_paper_num) / 14 AS average_paper_num,
           sum(CASE fc_level WHEN 'a' THEN published_paper_num ELSE 0 END) / 14 AS average_a_paper_num,
           sum(CASE fc_level WHEN 'b' THEN published_paper_num ELSE 0 END) / 14 AS average_b_paper_num,
           sum(CASE fc_level WHEN 'c' THEN published_paper_num ELSE 0 END) / 14 AS average_c_paper_num,
           sum(CASE fc_level WHEN 'd' THEN published_paper_num ELSE 0 END) / 14 AS average_d_paper_num
    FROM tiered_activity t
    LEFT JOIN status_labels l ON l.audit_status = coalesce(t.audit_status, '头部')
    WHERE dt BETWEEN '20181001' AND '20181014' AND loaded_at::DATE <= DATE '2018-10-15'
      AND (t.audit_status IS NOT NULL OR level IN (1, 2))
      AND '20181014' IN (SELECT dt FROM tiered_activity)
    GROUP BY t.audit_status, row_label
), weeks AS (
    SELECT dt, row_label, strptime(stored_dt, '%Y%m%d')::DATE AS last_day
    FROM (
        VALUES ('20181015', '本周', '20181015'), ('20181015', '上周', '20181008'),
               ('20181022', '本周', '20181022'), ('20181022', '上周', '20181015')
    ) shown(dt, row_label, stored_dt)
    WHERE stored_dt IN (SELECT a.dt FROM activity a UNION SELECT q.dt FROM qualified_activity q)
), memberships AS (
    SELECT dt, loaded_at, user_id, published_paper_num AS papers,
           unnest(['dapan', 'self_dapan', 'self_head', 'non_qualified']) AS cohort,
           unnest([true, length(mobile) > 5, length(mobile) > 5 AND level IN (1, 2), audit_status IS NULL])
               AS belongs
    FROM activity
    UNION ALL
    SELECT dt, loaded_at, user_id, published_paper_num,
           unnest(['qualified', 'pass', 'ilegal_drop']),
           unnest([true, TRY_CAST(audit_status AS DOUBLE) = 3, TRY_CAST(audit_status AS DOUBLE) = 7])
    FROM qualified_activity
), cohorts AS (
    SELECT w.dt, row_label, w.cohort,
           sum(CASE WHEN belongs THEN papers WHEN m.dt IS NOT NULL THEN 0 END)::BIGINT AS total,
           CASE WHEN count(user_id) FILTER (belongs) > 0 THEN (total / count(DISTINCT user_id) FILTER (belongs))::FLOAT
                WHEN w.cohort = 'ilegal_drop' THEN 0
           END AS per_head
    FROM (
        SELECT *, unnest(['dapan', 'self_dapan', 'self_head', 'qualified', 'pass', 'ilegal_drop', 'non_qualified'])
                      AS cohort
        FROM weeks
    ) w
    LEFT JOIN memberships m
        ON m.cohort = w.cohort
        AND last_day - strptime(m.dt, '%Y%m%d')::DATE BETWEEN 0 AND 7
        AND loaded_at::DATE <= last_day + 1
    GROUP BY w.dt, row_label, w.cohort
)
SELECT 'report_user_coverage' AS report, '20181014' AS dt, row_label, measure, value
FROM coverage UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (row_label))))
UNION ALL
SELECT 'report_publishing_totals', dt, row_label, cohort || '_paper_num', total
FROM cohorts
WHERE cohort IN ('dapan', 'self_dapan', 'self_head')
UNION ALL
SELECT 'report_publishing_per_capita', dt, row_label, 'average_' || cohort || '_paper_num', per_head FROM cohorts
