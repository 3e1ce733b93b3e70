SELECT grouping(month_key, mp_channel_id_desc, level, fc_level)::INT AS rolled_up,
       month_key, mp_channel_id_desc, level, fc_level,
       coalesce(sum(e.amount), 0)::DECIMAL(28, 2) AS amount,
       coalesce(sum(e.pv), 0)::BIGINT AS pv,
       count(DISTINCT user_id) AS user_num,
       1000 * coalesce(sum(e.amount), 0) / nullif(sum(e.pv), 0) AS amount_per_1000_pv
FROM (SELECT *, dt[:6] AS month_key FROM earnings) e
GROUP BY CUBE (month_key, mp_channel_id_desc, level, fc_level)
HAVING count(*) > 0
