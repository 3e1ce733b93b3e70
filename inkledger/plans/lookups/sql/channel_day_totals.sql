SELECT dt, mp_channel_id_desc, sum(amount)::DECIMAL(28, 2) AS amount, sum(COLUMNS('pv$'))::BIGINT
FROM earnings
GROUP BY dt, mp_channel_id_desc
