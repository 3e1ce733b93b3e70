SELECT dt, mp_channel_id_desc, sum(COLUMNS('^(pc|wap|app)_pv$')) / nullif(sum(pv), 0) AS "\1_pv_ratio"
FROM earnings
GROUP BY dt, mp_channel_id_desc
