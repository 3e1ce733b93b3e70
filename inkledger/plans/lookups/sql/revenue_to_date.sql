SELECT count(*) AS row_count, count(DISTINCT user_id) AS user_num,
       sum(amount)::DECIMAL(28, 2) AS amount, sum(pv)::BIGINT AS pv
FROM earnings
