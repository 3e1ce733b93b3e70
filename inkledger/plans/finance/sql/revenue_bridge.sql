WITH weekly AS (
    SELECT user_id, date_trunc('week', strptime(dt, '%Y%m%d'))::DATE AS week,
           coalesce(sum(amount), 0) AS total
    FROM earnings
    GROUP BY ALL
), moves AS (
    SELECT coalesce(c.week, p.week + 7) AS week, p.total AS earlier, c.total AS later
    FROM weekly c
    FULL JOIN weekly p ON p.user_id IS NOT DISTINCT FROM c.user_id AND p.week + 7 = c.week
)
SELECT strftime(week, '%Y%m%d') AS week_start,
       CASE WHEN earlier IS NULL THEN 'new' WHEN later IS NULL THEN 'lost'
            WHEN later > earlier THEN 'up' WHEN later < earlier THEN 'down' ELSE 'flat' END AS movement,
       count(*) AS user_num,
       coalesce(sum(earlier), 0)::DECIMAL(28, 2) AS previous_amount,
       coalesce(sum(later), 0)::DECIMAL(28, 2) AS current_amount,
       (current_amount - previous_amount)::DECIMAL(28, 2) AS amount_change
FROM moves
WHERE week IN (SELECT week FROM weekly) AND week - 7 IN (SELECT week FROM weekly)
GROUP BY week_start, movement
