WITH days AS (
    SELECT user_id, strptime(dt, '%Y%m%d')::DATE AS day, coalesce(sum(amount), 0) AS earned
    FROM earnings
    GROUP BY ALL
), cases AS (
    SELECT d.user_id, d.earned, abs(d.earned - y.earned) AS delta,
           EXISTS (
               FROM penalties p
               WHERE p.user_id = d.user_id AND p.amount > 0 AND strptime(p.dt, '%Y%m%d')::DATE - d.day BETWEEN 1 AND 7
           ) AS hit
    FROM days d
    LEFT JOIN days y ON y.user_id = d.user_id AND y.day = d.day - 1
    WHERE d.user_id IS NOT NULL AND d.day + 7 <= (SELECT max(day) FROM days)
), scores AS (
    SELECT user_id, hit, unnest(['high_earner', 'revenue_delta']) AS alert, unnest([earned, delta]) AS score FROM cases
), entries AS (
    SELECT alert, score, 1 AS alerts, hit::INT AS hits, 0 AS publishers FROM scores
    UNION ALL
    SELECT alert, max(score), 0, 0, 1 FROM scores GROUP BY alert, user_id
    UNION ALL
    VALUES ('high_earner', 300, 0, 0, 0), ('revenue_delta', 250, 0, 0, 0)
), reached AS (
    SELECT DISTINCT alert, score::DECIMAL(28, 2) AS threshold,
           (sum(alerts) OVER at_least)::BIGINT AS alert_num,
           (sum(hits) OVER at_least)::BIGINT AS hit_num,
           (sum(publishers) OVER at_least)::BIGINT AS publisher_num
    FROM entries
    WHERE score > 0
    WINDOW at_least AS (PARTITION BY alert ORDER BY score DESC)
)
SELECT *,
       hit_num / nullif(alert_num, 0) AS alert_precision,
       hit_num / nullif((SELECT count(*) FROM cases WHERE hit), 0) AS alert_recall
FROM reached
