SELECT service_id, service_name, memory_mb, traffic_volume_rps, dependencies
FROM services
WHERE latency_critical
ORDER BY traffic_volume_rps DESC NULLS LAST, service_id
