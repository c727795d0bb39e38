WITH stats AS (
-- include operators/traffic_features
),
outbound AS (
-- include operators/outbound_latency
)
SELECT strategy, service_id, region, coalesce(stats.avg_requests, 0) AS avg_requests,
       coalesce(std_requests, 0) AS std_requests, coalesce(max_requests, 0) AS max_requests, latency_critical,
       avg_outbound_latency AS avg_latency, coalesce(stats.avg_requests, 0) * cost_per_request AS cost
FROM placement_plans
LEFT JOIN stats USING (service_id, region)
LEFT JOIN services USING (service_id)
LEFT JOIN outbound USING (region)
LEFT JOIN cloud_regions USING (region)
