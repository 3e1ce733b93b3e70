SELECT user_id, sum(published_paper_num)::BIGINT AS paper_num
FROM activity
WHERE length(mobile) > 5
GROUP BY user_id
