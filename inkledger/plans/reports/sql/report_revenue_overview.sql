WITH week AS (
    SELECT * FROM earnings WHERE dt BETWEEN '20181008' AND '20181015'
), leaders AS (
    SELECT dt, sum(amount) AS earned
    FROM week
    GROUP BY dt, user_id
    HAVING earned > 0
    QUALIFY row_number() OVER (PARTITION BY dt ORDER BY earned DESC) <= 10
), days AS (
    SELECT dt,
           sum(amount)::DECIMAL(28, 2) AS total_amount,
           sum(CASE fc_level WHEN 'a' THEN amount ELSE 0 END)::DECIMAL(28, 2) AS a_amount,
           sum(CASE fc_level WHEN 'b' THEN amount ELSE 0 END)::DECIMAL(28, 2) AS b_amount,
           sum(CASE fc_level WHEN 'c' THEN amount ELSE 0 END)::DECIMAL(28, 2) AS c_amount,
           sum(CASE fc_level WHEN 'd' THEN amount ELSE 0 END)::DECIMAL(28, 2) AS d_amount,
           (SELECT sum(earned) FROM leaders WHERE leaders.dt = week.dt)::DECIMAL(28, 2) AS top10_amount
    FROM week
    GROUP BY dt
)
SELECT *, COLUMNS('^(a|b|c|d|top10)_amount$') / nullif(total_amount, 0) AS "\1_amount_ratio"
FROM days
WHERE top10_amount IS NOT NULL
