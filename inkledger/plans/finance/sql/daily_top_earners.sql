WITH listed AS (
    SELECT dt, user_id, sum(amount)::DECIMAL(28, 2) AS total, strptime(dt, '%Y%m%d')::DATE AS day,
           row_number() OVER (PARTITION BY dt ORDER BY total DESC, user_id NULLS FIRST)::INT AS place
    FROM earnings
    GROUP BY dt, user_id
    HAVING total > 0
    QUALIFY place <= 10
)
SELECT l.dt, l.place AS position, l.user_id, l.total AS amount,
       max(earlier.place) FILTER (earlier.day = l.day - 1) AS previous_position,
       count(*) AS days_in_top
FROM listed l
JOIN listed earlier ON earlier.user_id IS NOT DISTINCT FROM l.user_id AND earlier.day <= l.day
GROUP BY l.dt, l.place, l.user_id, l.total
