WITH
-- include sources/judged_lines_cte
, plan_sizes AS (
    SELECT CASE WHEN latency_critical
                THEN least(2, (SELECT count(DISTINCT region1) FROM new_latency WHERE latency_ms IS NOT NULL))
                WHEN count(DISTINCT region) > 0 THEN least(3, count(DISTINCT region))
                ELSE least(3, (SELECT count(*) FROM cloud_regions)) END AS pairs
    FROM new_catalog LEFT JOIN (FROM new_traffic WHERE requests IS NOT NULL) USING (service_id)
    GROUP BY service_id, latency_critical
)
SELECT 'load' AS stage, 'services' AS output_name, count(*) AS row_count FROM new_services
UNION ALL SELECT 'load', 'regional_latency', count(*) FROM new_latency
UNION ALL SELECT 'load', 'traffic_patterns', count(*) FROM new_traffic
UNION ALL SELECT 'load', 'service_placement', count(*) FROM new_placement
UNION ALL SELECT 'train', 'latency_importance', 9
UNION ALL SELECT 'train', 'strategy_importance', 5
UNION ALL SELECT 'compare', 'treatment_plan', coalesce(sum(pairs), 0)::BIGINT FROM plan_sizes
UNION ALL SELECT 'compare', 'report', 1
