WITH numbered AS (
    SELECT *, row_number() OVER (
               PARTITION BY user_id, user_name, passport, level, mp_channel_id_desc, home_page, fc_level,
                            amount, pv, pc_pv, wap_pv, app_pv, dt
               ORDER BY loaded_at
           ) AS copy_number
    FROM earnings
)
SELECT user_id, dt[:6] AS month_key,
       count(*) AS repeated_rows,
       sum(amount)::DECIMAL(28, 2) AS repeated_amount,
       max(loaded_at) AS last_repeated_at
FROM numbered
WHERE copy_number > 1 AND amount <> 0
GROUP BY ALL
