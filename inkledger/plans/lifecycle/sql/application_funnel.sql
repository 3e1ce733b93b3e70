WITH applied AS (
    SELECT user_id, min(dt) AS applied_dt
    FROM user_stat
    WHERE user_id IS NOT NULL AND if_apply = 1
    GROUP BY user_id
), approved AS (
    SELECT *,
           (SELECT min(dt) FROM user_stat s
            WHERE s.user_id = a.user_id AND dt >= applied_dt AND if_access = 1) AS approved_dt
    FROM applied a
), journeys AS (
    SELECT *,
           (SELECT min(dt) FROM earnings e
            WHERE e.user_id = a.user_id AND dt >= approved_dt AND amount > 0) AS earned_dt,
           (SELECT min(dt) FROM user_stat s
            WHERE s.user_id = a.user_id AND dt >= approved_dt AND 1 IN (if_quit, if_punish)) AS left_dt
    FROM approved a
)
SELECT strftime(date_trunc('week', strptime(applied_dt, '%Y%m%d')), '%Y%m%d') AS week_start,
       count(*) AS applied_num,
       count(approved_dt) AS approved_num,
       count(earned_dt) AS earning_num,
       count(left_dt) AS left_num,
       avg(date_diff('day', strptime(applied_dt, '%Y%m%d'), strptime(earned_dt, '%Y%m%d'))) AS days_to_earning
FROM journeys
GROUP BY week_start
