SELECT user_id,
       coalesce(sum(pc_pv), 0) / sum(pv) AS pc_share,
       coalesce(sum(wap_pv), 0) / sum(pv) AS wap_share,
       coalesce(sum(app_pv), 0) / sum(pv) AS app_share,
       coalesce(sum(pv) FILTER (fc_level = 'a'), 0) / sum(pv) AS a_share,
       coalesce(sum(pv) FILTER (fc_level = 'b'), 0) / sum(pv) AS b_share,
       coalesce(sum(pv) FILTER (fc_level = 'c'), 0) / sum(pv) AS c_share,
       coalesce(sum(pv) FILTER (fc_level = 'd'), 0) / sum(pv) AS d_share
FROM earnings
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING sum(pv) > 0
