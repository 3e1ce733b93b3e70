SELECT user_name,
       sum(amount)::DECIMAL(28, 2) AS base_amount,
       sum(e.pc_pv)::BIGINT AS pc_pv,
       sum(e.wap_pv)::BIGINT AS wap_pv,
       sum(e.app_pv)::BIGINT AS app_pv,
       sum(e.pc_pv) / nullif(sum(pv), 0) AS pc_pv_ratio,
       sum(e.wap_pv) / nullif(sum(pv), 0) AS wap_pv_ratio,
       sum(e.app_pv) / nullif(sum(pv), 0) AS app_pv_ratio,
       dt, level, mp_channel_id_desc, passport, home_page
FROM earnings e
WHERE dt = '20181015'
GROUP BY ALL
HAVING sum(amount) >= 300
ORDER BY base_amount DESC
