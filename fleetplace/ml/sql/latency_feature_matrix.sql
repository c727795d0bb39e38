WITH
-- include ml/featured_records_cte
SELECT service_id, region, timestamp, memory_mb, cpu_cores, dependencies, avg_requests, std_requests,
       max_requests, cv_requests, avg_outbound_latency, instances, avg_latency_ms
FROM records
WHERE isfinite(avg_latency_ms) AND isfinite(cpu_cores) AND isfinite(avg_outbound_latency)
