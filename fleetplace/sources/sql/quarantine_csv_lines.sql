WITH
-- include sources/judged_lines_cte
SELECT file_name, line_no, table_name, line_text, reason, bad_column FROM judged WHERE reason IS NOT NULL
