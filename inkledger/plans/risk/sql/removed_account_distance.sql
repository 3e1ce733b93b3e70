WITH RECURSIVE identifiers AS (
    SELECT user_id, 'login' AS kind, passport AS identifier FROM earnings WHERE passport <> ''
    UNION
    SELECT user_id, 'phone', mobile FROM activity WHERE length(mobile) > 5
), links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other_id
    FROM identifiers a
    JOIN identifiers b USING (kind, identifier)
    WHERE a.user_id <> b.user_id
), reached(user_id, hops, removed_user_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id FROM activity WHERE user_id IS NOT NULL AND audit_status = '7'
    UNION ALL
    SELECT other_id, min(hops) + 1, min(removed_user_id)
    FROM reached
    JOIN links USING (user_id)
    WHERE other_id NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY other_id
)
SELECT * FROM reached
