reports AS (
    SELECT report_id,
           CASE WHEN json_valid(report_json) AND regexp_matches(report_json, '^\s*\{')
                THEN report_json::JSON END AS report
    FROM experiment_reports
)
