SELECT mp_channel_id_desc, sum(amount) / 15 AS daily_amount, sum(pv) / 15 AS daily_pv
FROM earnings
WHERE dt BETWEEN '20181001' AND '20181015'
GROUP BY mp_channel_id_desc
