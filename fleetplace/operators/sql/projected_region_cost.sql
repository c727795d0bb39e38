-- For start 2025-04-07.
WITH
-- include operators/calendar_cte
, hourly AS (
    SELECT region, cost_per_request, is_weekend,
           (SELECT coalesce(sum(trunc((traffic_volume_rps * multiplier) * demand_factor)::BIGINT), 0)
            FROM services) AS requests
    FROM (FROM cloud_regions WHERE isfinite(demand_factor)), calendar
)
SELECT region, midnight::DATE AS day, sum(requests)::BIGINT AS total_requests,
       max(requests)::BIGINT AS peak_hour_requests, sum(requests) * cost_per_request AS cost
FROM range(TIMESTAMP '2025-04-07', TIMESTAMP '2025-04-07' + INTERVAL 90 DAY, INTERVAL 1 DAY) AS d(midnight)
JOIN hourly ON is_weekend = (isodow(midnight) >= 6)
GROUP BY region, midnight, cost_per_request
