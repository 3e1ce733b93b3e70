WITH RECURSIVE days AS (
    SELECT user_id, dt,
           coalesce(sum(credit), 0)::DECIMAL(28, 2) AS earned,
           coalesce(sum(fine), 0)::DECIMAL(28, 2) AS fined,
           row_number() OVER (PARTITION BY user_id ORDER BY dt) AS step
    FROM (
        SELECT user_id, dt, amount AS credit FROM earnings
        UNION ALL BY NAME
        SELECT user_id, dt, amount AS fine FROM penalties
    )
    WHERE user_id IS NOT NULL
    GROUP BY user_id, dt
), ledger AS (
    SELECT *, (earned - fined)::DECIMAL(28, 2) AS balance FROM days WHERE step = 1
    UNION ALL
    SELECT d.*, d.earned - d.fined - greatest(-l.balance, 0)
    FROM ledger l
    JOIN days d ON d.user_id = l.user_id AND d.step = l.step + 1
)
SELECT user_id, dt, earned, fined, greatest(balance, 0) AS payable, greatest(-balance, 0) AS debt
FROM ledger
