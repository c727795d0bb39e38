SELECT latency_critical, count(DISTINCT service_id) AS num_services, sum(requests)::BIGINT AS total_requests
FROM services LEFT JOIN traffic_patterns USING (service_id)
GROUP BY latency_critical
