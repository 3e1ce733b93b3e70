WITH days AS (
    SELECT dt, level, fc_level AS tier, published_paper_num AS papers,
           coalesce(is_workday = 1, isodow(strptime(dt, '%Y%m%d')) <= 5) AS works
    FROM tiered_activity
    LEFT JOIN work_calendar USING (dt)
)
SELECT dt[:6] AS month_key, level,
       sum(CASE WHEN works THEN papers ELSE 0 END)::BIGINT AS workday_total_num,
       sum(CASE WHEN works AND tier = 'a' THEN papers ELSE 0 END)::BIGINT AS workday_a_num,
       sum(CASE WHEN works AND tier = 'b' THEN papers ELSE 0 END)::BIGINT AS workday_b_num,
       sum(CASE WHEN works AND tier = 'c' THEN papers ELSE 0 END)::BIGINT AS workday_c_num,
       sum(CASE WHEN works AND tier = 'd' THEN papers ELSE 0 END)::BIGINT AS workday_d_num,
       sum(CASE WHEN NOT works THEN papers ELSE 0 END)::BIGINT AS rest_day_total_num,
       sum(CASE WHEN NOT works AND tier = 'a' THEN papers ELSE 0 END)::BIGINT AS rest_day_a_num,
       sum(CASE WHEN NOT works AND tier = 'b' THEN papers ELSE 0 END)::BIGINT AS rest_day_b_num,
       sum(CASE WHEN NOT works AND tier = 'c' THEN papers ELSE 0 END)::BIGINT AS rest_day_c_num,
       sum(CASE WHEN NOT works AND tier = 'd' THEN papers ELSE 0 END)::BIGINT AS rest_day_d_num
FROM days
GROUP BY month_key, level
