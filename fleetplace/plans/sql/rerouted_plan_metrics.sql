WITH hosts AS (SELECT DISTINCT region AS host FROM placement_plans),
-- include plans/routes_cte
, nearest AS (
    SELECT strategy, routes.*
    FROM routes JOIN placement_plans plan ON plan.service_id = routes.service_id AND plan.region = host
    QUALIFY row_number() OVER (PARTITION BY strategy, routes.service_id, routes.region ORDER BY p, host) = 1
)
SELECT strategy, sum(w) AS total_requests, coalesce(sum(w) FILTER (host = n.region), 0) AS local_requests,
       sum(w * p) / sum(w) AS avg_latency_ms, coalesce(sum(w * cost_per_request), 0) AS total_cost,
       coalesce(sum(w) FILTER (cost_per_request IS NULL), 0) AS unpriced_requests
FROM nearest n LEFT JOIN cloud_regions c ON c.region = host AND isfinite(cost_per_request)
GROUP BY strategy
