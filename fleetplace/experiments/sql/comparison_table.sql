WITH
-- include sources/readable_reports_cte
, lines AS (
    SELECT *, unnest(range(1, 6))::INTEGER AS metric_order,
           unnest(['avg_latency_ms', 'total_cost', 'total_placement_pairs', 'redundancy_score',
                   'critical_services_latency_ms']) AS metric
    FROM reports
    WHERE report IS NOT NULL
)
SELECT report_id, metric, metric_order,
       round_even(nullif((report -> 'control_metrics' ->> metric)::DOUBLE, 'NaN'), 2) AS control_value,
       round_even(nullif((report -> 'treatment_metrics' ->> metric)::DOUBLE, 'NaN'), 2) AS treatment_value
FROM lines
