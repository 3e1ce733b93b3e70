WITH arrivals AS (
    SELECT DATE '2018-10-16' - strptime(dt, '%Y%m%d')::DATE AS age,
           loaded_at::DATE - strptime(dt, '%Y%m%d')::DATE AS delay,
           coalesce(sum(amount), 0) AS amount, count(*) AS n
    FROM earnings
    WHERE dt <= '20181015'
    GROUP BY ALL
), days AS (
    SELECT age,
           coalesce(sum(amount) FILTER (delay <= age), 0) AS booked,
           coalesce(sum(amount) FILTER (delay > age), 0) AS late,
           coalesce(sum(n) FILTER (delay <= age), 0) AS n
    FROM (SELECT unnest(generate_series(1, max(age))) AS age FROM arrivals)
    LEFT JOIN arrivals USING (age)
    GROUP BY age
), usual_day AS (
    SELECT median(booked::DOUBLE) AS usual_amount, median(n::DOUBLE) AS usual_n FROM days WHERE age <= 14 AND n > 0
), stragglers AS (
    SELECT delay, sum(amount)::DOUBLE / ((SELECT max(age) FROM arrivals WHERE delay <= age) - delay + 1) AS per_day
    FROM arrivals, usual_day
    WHERE delay <= age AND (amount >= usual_amount / 2 AND n >= usual_n / 2) IS NOT TRUE
    GROUP BY delay
)
SELECT strftime(DATE '2018-10-16' - age::INTEGER, '%Y%m%d') AS dt,
       booked::DECIMAL(28, 2) AS booked_amount,
       late::DECIMAL(28, 2) AS late_amount,
       CASE WHEN age <= 14 AND booked < usual_amount / 2 AND n < usual_n / 2 THEN usual_amount - booked
            ELSE (SELECT coalesce(sum(per_day), 0) FROM stragglers WHERE delay > days.age) END AS accrued_amount
FROM days, usual_day
