WITH members AS (
    SELECT user_id, date_trunc('week', strptime(min(dt), '%Y%m%d'))::DATE AS cohort
    FROM user_stat
    WHERE user_id IS NOT NULL AND if_access = 1
    GROUP BY user_id
), weekly AS (
    SELECT user_id, date_trunc('week', strptime(dt, '%Y%m%d'))::DATE AS week,
           bool_or(published_paper_num > 0) AS published
    FROM activity
    GROUP BY ALL
), followed AS (
    SELECT *, unnest(generate_series(cohort, (SELECT max(week) FROM weekly), INTERVAL 7 DAY))::DATE AS week
    FROM members
)
SELECT strftime(cohort, '%Y%m%d') AS cohort_week,
       ((week - cohort) // 7)::INT AS week_offset,
       count(*) AS cohort_size,
       count(*) FILTER (published) AS publishing_num,
       publishing_num / cohort_size AS retention
FROM followed
LEFT JOIN weekly USING (user_id, week)
GROUP BY cohort, week
