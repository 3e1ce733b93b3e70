WITH rates AS (
    SELECT fc_level, sum(amount)::DOUBLE / nullif(sum(pv), 0) AS rate
    FROM earnings
    WHERE dt BETWEEN '20180918' AND '20181015' AND fc_level IN ('a', 'b', 'c', 'd')
    GROUP BY fc_level
), period AS (
    SELECT *, dt = max(dt) OVER (PARTITION BY user_id) AS is_latest
    FROM tiered_activity
    WHERE dt BETWEEN '20180918' AND '20181015' AND user_id IS NOT NULL
)
SELECT user_id,
       coalesce(sum(published_paper_num), 0)::BIGINT AS paper_num,
       sum(pv)::BIGINT AS pv,
       coalesce(sum(pv * rate), 0) AS forgone_amount
FROM period
LEFT JOIN rates USING (fc_level)
GROUP BY user_id
HAVING bool_and(audit_status IS NOT DISTINCT FROM '1') FILTER (is_latest) AND sum(pv) > 0
ORDER BY forgone_amount DESC, user_id
