WITH hosts AS (SELECT DISTINCT region AS host FROM placement_plans),
-- include plans/routes_cte
, served AS (
    SELECT strategy, service_id, w, host, p,
           lead(host) OVER nearest AS next_host, lead(p) OVER nearest AS next_p
    FROM routes
    JOIN (SELECT DISTINCT strategy, service_id, region AS host FROM placement_plans) USING (service_id, host)
    WINDOW nearest AS (PARTITION BY strategy, service_id, region ORDER BY p, host)
    QUALIFY row_number() OVER nearest = 1
)
SELECT strategy, host AS failed_region, next_host AS fallback_region, count(DISTINCT service_id) AS num_services,
       sum(w) AS requests, sum(w * p) / sum(w) AS latency_before_ms, sum(w * next_p) / sum(w) AS latency_after_ms
FROM served
GROUP BY strategy, host, next_host
