WITH
-- include operators/calendar_cte
,
-- include operators/hourly_requests_cte
SELECT region, daypart, is_weekend, count(*) AS num_cells, sum(requests)::BIGINT AS actual_requests,
       sum(traffic_volume_rps * multiplier * demand_factor) AS projected_requests,
       avg(abs(requests - traffic_volume_rps * multiplier * demand_factor)) AS mean_abs_error
FROM hourly
JOIN services USING (service_id)
JOIN cloud_regions USING (region)
JOIN calendar ON hour = hour(hour_start) AND is_weekend = (isodow(hour_start) >= 6)
WHERE traffic_volume_rps IS NOT NULL AND isfinite(demand_factor)
GROUP BY ALL
