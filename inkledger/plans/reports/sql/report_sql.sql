SELECT concat_ws(chr(9),
                 coalesce(user_id::VARCHAR, 'NULL'),
                 dt,
                 coalesce(is_workday, (isodow(strptime(dt, '%Y%m%d')) <= 5)::INT),
                 coalesce(sum(amount)::VARCHAR, 'NULL')) AS line
FROM earnings
LEFT JOIN work_calendar USING (dt)
WHERE dt BETWEEN '20181008' AND '20181015'
GROUP BY user_id, dt, is_workday
