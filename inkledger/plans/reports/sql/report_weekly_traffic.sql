WITH week AS (
    SELECT user_id, level, audit_status, pv, fc_level AS tier, published_paper_num AS papers,
           coalesce(is_workday = 1, isodow(strptime(dt, '%Y%m%d')) <= 5) AS works
    FROM qualified_activity
    LEFT JOIN work_calendar USING (dt)
    WHERE dt BETWEEN '20181008' AND '20181015'
)
SELECT level, audit_status,
       count(user_id) AS media_num,
       count(*) FILTER (papers > 0) AS active_media_num,
       sum(papers)::BIGINT AS content_num,
       sum(CASE WHEN tier = 'a' THEN papers ELSE 0 END)::BIGINT AS a_published_num,
       sum(CASE WHEN tier = 'b' THEN papers ELSE 0 END)::BIGINT AS b_published_num,
       sum(CASE WHEN tier = 'c' THEN papers ELSE 0 END)::BIGINT AS c_published_num,
       sum(CASE WHEN tier = 'd' THEN papers ELSE 0 END)::BIGINT AS d_published_num,
       sum(CASE WHEN works THEN papers ELSE 0 END)::BIGINT AS workday_paper_total_num,
       sum(CASE WHEN works AND tier = 'a' THEN papers ELSE 0 END)::BIGINT AS workday_paper_a_num,
       sum(CASE WHEN works AND tier = 'b' THEN papers ELSE 0 END)::BIGINT AS workday_paper_b_num,
       sum(CASE WHEN works AND tier = 'c' THEN papers ELSE 0 END)::BIGINT AS workday_paper_c_num,
       sum(CASE WHEN works AND tier = 'd' THEN papers ELSE 0 END)::BIGINT AS workday_paper_d_num,
       sum(CASE WHEN NOT works THEN papers ELSE 0 END)::BIGINT AS week_flagend_paper_total_num,
       sum(CASE WHEN NOT works AND tier = 'a' THEN papers ELSE 0 END)::BIGINT AS week_flagend_paper_a_num,
       sum(CASE WHEN NOT works AND tier = 'b' THEN papers ELSE 0 END)::BIGINT AS week_flagend_paper_b_num,
       sum(CASE WHEN NOT works AND tier = 'c' THEN papers ELSE 0 END)::BIGINT AS week_flagend_paper_c_num,
       sum(CASE WHEN NOT works AND tier = 'd' THEN papers ELSE 0 END)::BIGINT AS week_flagend_paper_d_num,
       sum(CASE WHEN tier = 'a' THEN pv ELSE 0 END)::BIGINT AS a_pv,
       sum(CASE WHEN tier = 'b' THEN pv ELSE 0 END)::BIGINT AS b_pv,
       sum(CASE WHEN tier = 'c' THEN pv ELSE 0 END)::BIGINT AS c_pv,
       sum(CASE WHEN tier = 'd' THEN pv ELSE 0 END)::BIGINT AS d_pv
FROM week
GROUP BY ALL
