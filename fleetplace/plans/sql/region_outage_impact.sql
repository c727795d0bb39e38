WITH hosted AS (
    SELECT *, count(*) OVER (PARTITION BY strategy, service_id) = 1 AS is_stranded
    FROM (SELECT DISTINCT * FROM placement_plans)
)
SELECT strategy, region, count(*) AS hosted_services, count(*) FILTER (is_stranded) AS stranded_services,
       count(*) FILTER (is_stranded AND latency_critical) AS stranded_critical,
       coalesce(sum(requests) FILTER (is_stranded), 0)::BIGINT AS stranded_requests
FROM hosted
LEFT JOIN services USING (service_id)
LEFT JOIN (SELECT service_id, sum(requests) AS requests FROM traffic_patterns GROUP BY ALL) USING (service_id)
GROUP BY ALL
