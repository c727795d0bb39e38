WITH
-- include sources/judged_lines_cte
SELECT * FROM new_traffic
