WITH accounts AS (
    SELECT dt, user_name, passport, level, mp_channel_id_desc, home_page,
           sum(COLUMNS('^(amount|pv|pc_pv|wap_pv|app_pv)$'))
    FROM earnings
    GROUP BY ALL
)
SELECT t.user_name,
       t.amount::DECIMAL(28, 2) AS t_amount,
       y.amount::DECIMAL(28, 2) AS y_amount,
       abs(t.amount - y.amount)::DECIMAL(28, 2) AS amount_sub,
       abs(t.pv - y.pv)::BIGINT AS pv_sub,
       abs(t.pc_pv - y.pc_pv)::BIGINT AS pv_pc_sub,
       abs(t.wap_pv - y.wap_pv)::BIGINT AS pv_wap_pv,
       abs(t.app_pv - y.app_pv)::BIGINT AS pv_app_sub,
       t.dt, t.level, t.mp_channel_id_desc, t.passport, t.home_page
FROM accounts t
JOIN accounts y USING (passport)
WHERE t.dt = '20181015' AND y.dt = '20181014' AND abs(t.amount - y.amount) >= 250
