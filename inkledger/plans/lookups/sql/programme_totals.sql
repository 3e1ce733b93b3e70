SELECT sum(CASE if_apply WHEN 1 THEN 1 ELSE 0 END)::BIGINT AS d_apply_num,
       sum(CASE if_noaudit WHEN 1 THEN 1 ELSE 0 END)::BIGINT AS d_to_check,
       sum(CASE if_access WHEN 1 THEN 1 ELSE 0 END)::BIGINT AS d_apply_pass,
       sum(CASE if_quit WHEN 1 THEN 1 ELSE 0 END)::BIGINT AS d_quit,
       sum(CASE if_punish WHEN 1 THEN 1 ELSE 0 END)::BIGINT AS d_ilegal,
       (SELECT sum(amount) FROM earnings)::DECIMAL(28, 2) AS earned,
       (SELECT sum(amount) FROM penalties)::DECIMAL(28, 2) AS fined
FROM user_stat
