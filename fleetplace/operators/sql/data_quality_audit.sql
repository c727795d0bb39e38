WITH listed AS (SELECT region FROM cloud_regions),
counts AS (
    SELECT 'services' AS table_name, count(*) AS total_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM services)) AS repeated_row,
           count(*) FILTER (service_name IS NULL OR memory_mb IS NULL OR cpu_cores IS NULL OR isnan(cpu_cores)
                            OR latency_critical IS NULL OR traffic_volume_rps IS NULL
                            OR dependencies IS NULL) AS missing_value,
           count(*) FILTER (memory_mb < 0 OR cpu_cores < 0 OR traffic_volume_rps < 0
                            OR dependencies < 0) AS negative_value
    FROM services
    UNION ALL BY NAME
    SELECT 'traffic_patterns' AS table_name, count(*) AS total_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM traffic_patterns)) AS repeated_row,
           count(*) FILTER (service_id IS NULL OR region IS NULL OR hour IS NULL OR requests IS NULL
                            OR timestamp IS NULL) AS missing_value,
           count(*) FILTER (hour < 0 OR requests < 0) AS negative_value,
           count(region) FILTER (region NOT IN (FROM listed)) AS unknown_region,
           count(service_id) FILTER (service_id NOT IN (SELECT service_id FROM services)) AS unknown_service,
           count(*) FILTER (hour <> hour(timestamp)) AS hour_mismatch
    FROM traffic_patterns
    UNION ALL BY NAME
    SELECT 'regional_latency' AS table_name, count(*) AS total_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM regional_latency)) AS repeated_row,
           count(*) FILTER (region1 IS NULL OR region2 IS NULL OR latency_ms IS NULL OR isnan(latency_ms)
                            OR timestamp IS NULL) AS missing_value,
           count(*) FILTER (latency_ms < 0) AS negative_value,
           count(*) FILTER (region1 IS NOT NULL AND region1 NOT IN (FROM listed)
                            OR region2 IS NOT NULL AND region2 NOT IN (FROM listed)) AS unknown_region
    FROM regional_latency
    UNION ALL BY NAME
    SELECT 'service_placement' AS table_name, count(*) AS total_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM service_placement)) AS repeated_row,
           count(*) FILTER (service_id IS NULL OR region IS NULL OR timestamp IS NULL OR instances IS NULL
                            OR avg_latency_ms IS NULL OR isnan(avg_latency_ms)
                            OR error_rate IS NULL OR isnan(error_rate)) AS missing_value,
           count(*) FILTER (instances < 0 OR avg_latency_ms < 0 OR error_rate < 0) AS negative_value,
           count(region) FILTER (region NOT IN (FROM listed)) AS unknown_region,
           count(service_id) FILTER (service_id NOT IN (SELECT service_id FROM services)) AS unknown_service,
           count(*) FILTER (error_rate > 1 AND NOT isnan(error_rate)) AS rate_above_one
    FROM service_placement
)
SELECT table_name, rule, violations, total_rows
FROM counts UNPIVOT (violations FOR rule IN (missing_value, repeated_row, negative_value, unknown_region,
                                             unknown_service, hour_mismatch, rate_above_one))
