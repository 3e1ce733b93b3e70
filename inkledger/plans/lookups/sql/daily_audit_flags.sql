SELECT dt,
       count(*) FILTER (if_apply = 1) AS d_apply_num,
       count(*) FILTER (if_noaudit = 1) AS d_to_check,
       count(*) FILTER (if_access = 1) AS d_apply_pass,
       count(*) FILTER (if_quit = 1) AS d_quit,
       count(*) FILTER (if_punish = 1) AS d_ilegal
FROM user_stat
GROUP BY dt
