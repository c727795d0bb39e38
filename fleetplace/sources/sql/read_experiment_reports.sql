WITH
-- include sources/readable_reports_cte
SELECT report_id, report IS NOT NULL AS is_readable,
       (report ->> '$.control_metrics.strategy') AS control_strategy,
       (report ->> '$.control_metrics.total_placement_pairs')::BIGINT AS control_total_placement_pairs,
       nullif((report ->> '$.control_metrics.total_requests')::DOUBLE, 'NaN') AS control_total_requests,
       nullif((report ->> '$.control_metrics.avg_latency_ms')::DOUBLE, 'NaN') AS control_avg_latency_ms,
       nullif((report ->> '$.control_metrics.total_cost')::DOUBLE, 'NaN') AS control_total_cost,
       nullif((report ->> '$.control_metrics.redundancy_score')::DOUBLE, 'NaN') AS control_redundancy_score,
       nullif((report ->> '$.control_metrics.critical_services_latency_ms')::DOUBLE, 'NaN')
           AS control_critical_services_latency_ms,
       (report ->> '$.treatment_metrics.strategy') AS treatment_strategy,
       (report ->> '$.treatment_metrics.total_placement_pairs')::BIGINT AS treatment_total_placement_pairs,
       nullif((report ->> '$.treatment_metrics.total_requests')::DOUBLE, 'NaN') AS treatment_total_requests,
       nullif((report ->> '$.treatment_metrics.avg_latency_ms')::DOUBLE, 'NaN') AS treatment_avg_latency_ms,
       nullif((report ->> '$.treatment_metrics.total_cost')::DOUBLE, 'NaN') AS treatment_total_cost,
       nullif((report ->> '$.treatment_metrics.redundancy_score')::DOUBLE, 'NaN')
           AS treatment_redundancy_score,
       nullif((report ->> '$.treatment_metrics.critical_services_latency_ms')::DOUBLE, 'NaN')
           AS treatment_critical_services_latency_ms,
       nullif((report ->> '$.improvements.latency_reduction_pct')::DOUBLE, 'NaN') AS latency_reduction_pct,
       nullif((report ->> '$.improvements.cost_reduction_pct')::DOUBLE, 'NaN') AS cost_reduction_pct,
       nullif((report ->> '$.improvements.critical_latency_reduction_pct')::DOUBLE, 'NaN')
           AS critical_latency_reduction_pct,
       nullif((report ->> '$.statistical_significance.t_statistic')::DOUBLE, 'NaN') AS t_statistic,
       nullif((report ->> '$.statistical_significance.p_value')::DOUBLE, 'NaN') AS p_value,
       (report ->> '$.statistical_significance.is_significant')::BOOLEAN AS is_significant
FROM reports
