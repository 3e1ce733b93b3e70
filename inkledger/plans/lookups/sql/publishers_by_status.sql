WITH status_labels(audit_status, label) AS (
    VALUES ('1', '本月未申请用户'),
           ('2', '本月待审核用户'),
           ('3', '本月通过用户'),
           ('4', '本月驳回用户'),
           ('5', '本月退出用户'),
           ('7', '本月违规退出用户'),
           ('头部', '本月无资格用户（1/2级)')
)
SELECT dt[:6] AS month_key, audit_status, count(DISTINCT user_id) AS user_num, label
FROM activity
LEFT JOIN status_labels USING (audit_status)
GROUP BY ALL
