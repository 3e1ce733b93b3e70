SELECT dt, coalesce(mp_channel_id_desc, 'unassigned') AS channel,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM earnings
GROUP BY dt, channel
