-- For start 2025-04-11 and 2 days.
WITH
-- include operators/calendar_cte
, hours AS (
    SELECT timestamp, hour, multiplier
    FROM range(TIMESTAMP '2025-04-11', TIMESTAMP '2025-04-13', INTERVAL 1 HOUR) AS h(timestamp)
    JOIN calendar ON hour = hour(timestamp) AND is_weekend = (isodow(timestamp) >= 6)
)
SELECT service_id, region, hour, trunc((traffic_volume_rps * multiplier) * demand_factor)::BIGINT AS requests,
       timestamp
FROM services, cloud_regions, hours
WHERE traffic_volume_rps IS NOT NULL AND isfinite(demand_factor)
