WITH
-- include sources/judged_lines_cte
, lines AS (
    SELECT table_name, line_no, reason,
           len([i FOR i IN range(1, len(f) + 1) IF f[i] IS NULL OR kinds[i] = 'double' AND f[i] = 'NaN']) AS nulls,
           try_cast(f[list_position(kinds, 'time')] AS TIMESTAMP) AS timestamp
    FROM layouts LEFT JOIN judged USING (table_name)
)
SELECT table_name, count(line_no) FILTER (reason IS NULL) AS row_count, count(reason) AS rejected_lines,
       coalesce(sum(nulls) FILTER (reason IS NULL), 0)::BIGINT AS null_cells,
       min(timestamp) FILTER (reason IS NULL) AS first_timestamp,
       max(timestamp) FILTER (reason IS NULL) AS last_timestamp
FROM lines
GROUP BY table_name
