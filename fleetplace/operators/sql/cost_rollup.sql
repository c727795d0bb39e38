SELECT CASE grouping(provider, region, week_start)
           WHEN 0 THEN 'week' WHEN 1 THEN 'region' WHEN 3 THEN 'provider' ELSE 'total' END AS level,
       provider, region, week_start, coalesce(sum(requests), 0)::BIGINT AS total_requests,
       coalesce(sum(requests * price), 0) AS total_cost,
       coalesce(sum(requests) FILTER (price IS NULL), 0)::BIGINT AS unpriced_requests,
       count(DISTINCT service_id) AS num_services
FROM (
    SELECT coalesce(provider, 'unknown') AS provider, region, date_trunc('week', timestamp)::DATE AS week_start,
           service_id, requests, CASE WHEN isfinite(cost_per_request) THEN cost_per_request END AS price
    FROM traffic_patterns LEFT JOIN cloud_regions USING (region)
    WHERE region IS NOT NULL AND requests IS NOT NULL AND timestamp IS NOT NULL
)
GROUP BY ROLLUP (provider, region, week_start)
