WITH progress AS (
    SELECT user_id, dt, loaded_at,
           sum(amount) OVER (PARTITION BY user_id, dt ORDER BY loaded_at) AS so_far,
           sum(amount) OVER (PARTITION BY user_id, dt) AS in_the_end
    FROM earnings
    WHERE user_id IS NOT NULL
)
SELECT user_id, dt,
       min(loaded_at) AS alerted_at,
       arg_min(so_far, loaded_at)::DECIMAL(28, 2) AS amount_at_alert,
       max(in_the_end)::DECIMAL(28, 2) AS final_amount
FROM progress
WHERE so_far >= 300
GROUP BY user_id, dt
