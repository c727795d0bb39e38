stats AS (
-- include operators/traffic_features
),
outbound AS (
-- include operators/outbound_latency
),
records AS (
    SELECT service_id, region, timestamp, coalesce(instances, 0) AS instances, avg_latency_ms, error_rate,
           coalesce(memory_mb, 0) AS memory_mb, coalesce(if(isnan(cpu_cores), NULL, cpu_cores), 0) AS cpu_cores,
           coalesce(latency_critical, false) AS latency_critical, coalesce(dependencies, 0) AS dependencies,
           coalesce(avg_requests, 0) AS avg_requests, coalesce(std_requests, 0) AS std_requests,
           coalesce(max_requests, 0) AS max_requests, coalesce(num_hours, 0) AS num_hours,
           coalesce(cv_requests, 0) AS cv_requests, coalesce(avg_outbound_latency, 0) AS avg_outbound_latency
    FROM service_placement
    LEFT JOIN services USING (service_id)
    LEFT JOIN stats USING (service_id, region)
    LEFT JOIN outbound USING (region)
)
