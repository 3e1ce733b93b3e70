WITH earners AS (
    SELECT dt, sum(amount)::DECIMAL(28, 2) AS earned FROM earnings GROUP BY dt, user_id HAVING earned > 0
), ordered AS (
    SELECT dt, earned,
           row_number() OVER poorest_first AS i,
           sum(earned) OVER poorest_first AS up_to_here,
           count(*) OVER (PARTITION BY dt) AS n,
           sum(earned) OVER (PARTITION BY dt) AS total
    FROM earners
    WINDOW poorest_first AS (PARTITION BY dt ORDER BY earned ROWS UNBOUNDED PRECEDING)
)
SELECT dt, n AS earner_num, total::DECIMAL(28, 2) AS total_amount,
       max(earned) FILTER (i = ceil(0.5 * n)) AS p50_amount,
       max(earned) FILTER (i = ceil(0.9 * n)) AS p90_amount,
       max(earned) FILTER (i = ceil(0.99 * n)) AS p99_amount,
       sum((2 * i - n - 1) * earned) / (n * total) AS gini,
       count(*) FILTER (total - up_to_here < 0.8 * total) AS earners_for_80_percent
FROM ordered
GROUP BY dt, n, total
