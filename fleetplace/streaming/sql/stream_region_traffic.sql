SELECT region, date_trunc('hour', timestamp) AS hour_start, count(*) AS samples,
       sum(requests)::BIGINT AS total_requests, max(requests) AS max_requests,
       sum(requests) * cost_per_request AS cost
FROM traffic_patterns LEFT JOIN cloud_regions USING (region)
WHERE region IS NOT NULL AND requests IS NOT NULL AND timestamp IS NOT NULL
GROUP BY region, hour_start, cost_per_request
