SELECT dt, level,
       sum(CASE fc_level WHEN 'a' THEN amount ELSE 0 END)::DECIMAL(28, 2) AS a_amount,
       sum(CASE fc_level WHEN 'b' THEN amount ELSE 0 END)::DECIMAL(28, 2) AS b_amount,
       sum(CASE fc_level WHEN 'c' THEN amount ELSE 0 END)::DECIMAL(28, 2) AS c_amount,
       sum(CASE fc_level WHEN 'd' THEN amount ELSE 0 END)::DECIMAL(28, 2) AS d_amount
FROM earnings
GROUP BY dt, level
