SELECT dt, mp_channel_id_desc, fc_level,
       sum(e.amount)::DECIMAL(28, 2) AS amount,
       sum(e.pv)::BIGINT AS pv,
       sum(e.amount) / nullif(sum(e.pv), 0) AS amount_per_view
FROM earnings e
GROUP BY ALL
