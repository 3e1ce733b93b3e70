SELECT user_id AS account_id, dt AS booking_dt, 'revenue_share' AS posting_type, amount,
       wap_pv + app_pv AS mobile_pv
FROM earnings
