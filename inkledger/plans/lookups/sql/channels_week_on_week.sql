SELECT CASE dt WHEN '20181015' THEN '本周' ELSE '上周' END AS week_flag, mp_channel_id_desc,
       sum(amount)::DECIMAL(28, 2) AS amount, sum(pv)::BIGINT AS pv
FROM earnings
WHERE dt IN ('20181015', '20181008')
GROUP BY dt, mp_channel_id_desc
