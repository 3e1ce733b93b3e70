WITH fines AS (
    SELECT user_id, dt, strptime(dt, '%Y%m%d')::DATE AS day, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS fined
    FROM penalties
    WHERE user_id IS NOT NULL
    GROUP BY user_id, dt
), traffic AS (
    SELECT user_id, strptime(dt, '%Y%m%d')::DATE AS day, published_paper_num AS papers, pv
    FROM tiered_activity
)
SELECT f.user_id, f.dt, f.fined AS penalty_amount,
       coalesce(sum(papers) FILTER (t.day < f.day), 0)::BIGINT AS papers_before,
       coalesce(sum(papers) FILTER (t.day > f.day), 0)::BIGINT AS papers_after,
       coalesce(sum(pv) FILTER (t.day < f.day), 0)::BIGINT AS pv_before,
       coalesce(sum(pv) FILTER (t.day > f.day), 0)::BIGINT AS pv_after,
       coalesce(f.day - 7 >= (SELECT min(day) FROM traffic) AND f.day + 7 <= (SELECT max(day) FROM traffic),
                false) AS is_complete
FROM fines f
LEFT JOIN traffic t ON t.user_id = f.user_id AND t.day BETWEEN f.day - 7 AND f.day + 7
GROUP BY f.user_id, f.dt, f.day, f.fined
