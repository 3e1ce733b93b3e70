SELECT dt,
       sum(pv - pc_pv - wap_pv - app_pv)::BIGINT AS net_gap,
       sum(abs(pv - pc_pv - wap_pv - app_pv))::BIGINT AS gross_gap
FROM earnings
GROUP BY dt
