SELECT hour, sum(requests)::BIGINT AS total_requests, round(avg(requests)) AS avg_requests_per_service_region
FROM traffic_patterns
GROUP BY hour
ORDER BY total_requests DESC NULLS LAST, hour NULLS LAST
LIMIT 10
