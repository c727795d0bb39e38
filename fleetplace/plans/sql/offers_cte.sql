hosts AS (SELECT region AS host FROM cloud_regions WHERE isfinite(cost_per_request)),
-- include plans/routes_cte
, offers AS (
    SELECT service_id, host AS region, round(sum(w * p) / sum(w), 6) AS user_latency_ms, cost_per_request
    FROM routes JOIN cloud_regions c ON c.region = host
    GROUP BY service_id, host, cost_per_request
)
