WITH
-- include sources/readable_reports_cte
, headline AS (
    SELECT report, unnest(['improvements.latency_reduction_pct', 'improvements.cost_reduction_pct',
                           'improvements.critical_latency_reduction_pct',
                           'statistical_significance.p_value']) AS path
    FROM (FROM reports WHERE report IS NOT NULL ORDER BY report_id DESC LIMIT 1)
),
panels AS (
    SELECT 'overview' AS panel, 'total_services' AS label, count(*)::DOUBLE AS value FROM services
    UNION ALL SELECT 'memory', memory_mb::VARCHAR, count(*) FROM services GROUP BY memory_mb
    UNION ALL SELECT 'criticality', latency_critical::VARCHAR, count(*) FROM services GROUP BY latency_critical
    UNION ALL
    SELECT 'top_traffic', service_id::VARCHAR, traffic_volume_rps
    FROM (
-- include operators/top_services
    )
    UNION ALL
    SELECT 'heatmap', region1 || '>' || region2, avg(latency_ms)
    FROM regional_latency
    WHERE NOT isnan(latency_ms)
    GROUP BY region1, region2
    UNION ALL SELECT 'experiment', split_part(path, '.', 2), (report ->> ('$.' || path))::DOUBLE FROM headline
)
SELECT * FROM panels WHERE label IS NOT NULL AND NOT isnan(value)
