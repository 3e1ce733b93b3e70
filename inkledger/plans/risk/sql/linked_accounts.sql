WITH RECURSIVE identifiers AS (
    SELECT user_id, 'login' AS kind, passport AS identifier FROM earnings WHERE passport <> ''
    UNION
    SELECT user_id, 'phone', mobile FROM activity WHERE length(mobile) > 5
), links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other_id
    FROM identifiers a
    JOIN identifiers b USING (kind, identifier)
    WHERE a.user_id <> b.user_id
), reached AS (
    SELECT user_id, user_id AS origin
    FROM (SELECT user_id FROM earnings UNION SELECT user_id FROM activity)
    WHERE user_id IS NOT NULL
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (user_id) WHERE origin < other_id
), members AS (
    SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id
)
SELECT user_id, group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size,
       coalesce(sum(earned) OVER (PARTITION BY group_id), 0)::DECIMAL(28, 2) AS group_amount
FROM members
LEFT JOIN (SELECT user_id, sum(amount) AS earned FROM earnings GROUP BY user_id) USING (user_id)
