WITH main_tiers AS (
    SELECT user_id, date_trunc('week', strptime(dt, '%Y%m%d'))::DATE AS week, fc_level
    FROM tiered_activity
    WHERE fc_level IN ('a', 'b', 'c', 'd')
    GROUP BY user_id, week, fc_level
    HAVING sum(published_paper_num) > 0
    QUALIFY row_number()
        OVER (PARTITION BY user_id, week ORDER BY sum(published_paper_num) DESC, fc_level) = 1
), moves AS (
    SELECT strftime(c.week, '%Y%m%d') AS week_start, p.fc_level AS from_tier, c.fc_level AS to_tier,
           count(*) AS user_num
    FROM main_tiers c
    JOIN main_tiers p ON p.user_id = c.user_id AND p.week = c.week - 7
    GROUP BY ALL
)
SELECT *, user_num / sum(user_num) OVER (PARTITION BY week_start, from_tier) AS share
FROM moves
