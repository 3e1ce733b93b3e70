WITH flags AS (SELECT * FROM user_stat WHERE dt = '20181015'),
     credits AS (SELECT * FROM earnings WHERE dt = '20181015' AND amount > 0),
     fines AS (SELECT * FROM penalties WHERE dt = '20181015')
SELECT sum(CASE if_apply WHEN 1 THEN 1 ELSE 0 END)::BIGINT AS d_apply_num,
       sum(CASE if_noaudit WHEN 1 THEN 1 ELSE 0 END)::BIGINT AS d_to_check,
       sum(CASE if_access WHEN 1 THEN 1 ELSE 0 END)::BIGINT AS d_apply_pass,
       sum(CASE if_quit WHEN 1 THEN 1 ELSE 0 END)::BIGINT AS d_quit,
       sum(CASE if_punish WHEN 1 THEN 1 ELSE 0 END)::BIGINT AS d_ilegal,
       (SELECT sum(amount) FROM credits)::DECIMAL(28, 2) AS total_d_profit,
       (SELECT count(DISTINCT user_id) FROM credits) AS d_profit_num,
       (SELECT count(DISTINCT user_id) FROM fines) AS penalty_num,
       (SELECT coalesce(sum(amount), 0) FROM fines)::DECIMAL(28, 2) AS total_d_penalty,
       ((SELECT sum(amount) FROM credits)
           - (SELECT coalesce(sum(amount), 0) FROM fines))::DECIMAL(28, 2) AS net_profit
FROM flags
