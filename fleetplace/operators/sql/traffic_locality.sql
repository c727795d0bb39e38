WITH
-- include operators/placed_days_cte
, counts AS (
    SELECT service_id, region, timestamp::DATE AS day, requests
    FROM traffic_patterns
    WHERE service_id IS NOT NULL AND region IS NOT NULL AND requests IS NOT NULL AND timestamp IS NOT NULL
)
SELECT c.day, region,
       coalesce(sum(requests) FILTER (list_contains(hosts, region)), 0)::BIGINT AS local_requests,
       coalesce(sum(requests) FILTER (NOT list_contains(hosts, region)), 0)::BIGINT AS remote_requests,
       coalesce(sum(requests) FILTER (hosts IS NULL), 0)::BIGINT AS unplaced_requests
FROM counts c
ASOF LEFT JOIN (SELECT service_id, day, list(region) AS hosts FROM placed GROUP BY ALL) p
    ON c.service_id = p.service_id AND c.day >= p.day
GROUP BY ALL
