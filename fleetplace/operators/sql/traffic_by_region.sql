SELECT region, sum(requests)::BIGINT AS total_requests, round(avg(requests)) AS avg_hourly_requests,
       count(DISTINCT service_id) AS num_services
FROM traffic_patterns
GROUP BY region
ORDER BY total_requests DESC NULLS LAST, region NULLS FIRST
