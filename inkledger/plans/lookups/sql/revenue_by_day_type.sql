SELECT dt, mp_channel_id_desc, sum(amount)::DECIMAL(28, 2) AS amount,
       coalesce(c.is_workday, (isodow(strptime(dt, '%Y%m%d')) <= 5)::INT) AS is_workday
FROM earnings
LEFT JOIN work_calendar c USING (dt)
GROUP BY dt, mp_channel_id_desc, c.is_workday
