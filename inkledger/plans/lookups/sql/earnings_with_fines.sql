SELECT user_id,
       sum(amount)::DECIMAL(28, 2) AS earned,
       (SELECT count(*) FROM penalties p WHERE p.user_id = e.user_id) AS fines,
       coalesce((SELECT sum(p.amount) FROM penalties p WHERE p.user_id = e.user_id), 0)::DECIMAL(28, 2)
           AS fined
FROM earnings e
WHERE user_id IS NOT NULL
GROUP BY user_id
