WITH dated AS (
    SELECT *, strptime(dt, '%Y%m%d') AS day, coalesce(is_workday = 1, isodow(day) <= 5) AS works
    FROM qualified_activity
    LEFT JOIN work_calendar USING (dt)
)
SELECT strftime(date_trunc('week', day), '%Y%m%d') AS week_start, level, audit_status,
       count(DISTINCT user_id) AS publisher_num,
       count(DISTINCT user_id) FILTER (published_paper_num > 0) AS active_publisher_num,
       coalesce(sum(published_paper_num), 0)::BIGINT AS content_num,
       coalesce(sum(published_paper_num) FILTER (works), 0)::BIGINT AS workday_paper_num,
       content_num - workday_paper_num AS rest_day_paper_num,
       coalesce(sum(pv), 0)::BIGINT AS pv,
       content_num / nullif(publisher_num, 0) AS papers_per_publisher
FROM dated
GROUP BY week_start, level, audit_status
