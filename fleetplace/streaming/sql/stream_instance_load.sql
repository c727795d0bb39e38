WITH
-- include operators/placed_days_cte
SELECT service_id, region, day, sum(requests)::BIGINT AS total_requests, instances,
       sum(requests) / instances AS requests_per_instance
FROM (SELECT *, timestamp::DATE AS day FROM traffic_patterns WHERE requests IS NOT NULL)
JOIN placed USING (service_id, region, day)
WHERE instances > 0
GROUP BY service_id, region, day, instances
