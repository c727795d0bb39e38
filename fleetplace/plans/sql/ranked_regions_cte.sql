-- include operators/mean_demand_cte
, fastest AS (SELECT region, l, row_number() OVER (ORDER BY l, region)::INTEGER AS slot FROM outbound),
busiest AS (
    SELECT *, row_number() OVER (PARTITION BY service_id ORDER BY w DESC, region)::INTEGER AS slot FROM demand
),
ranked AS (
    SELECT service_id, true AS is_critical, slot, region, l AS score
    FROM services, fastest
    WHERE latency_critical
    UNION ALL
    SELECT service_id, false, slot, region, w
    FROM services JOIN busiest USING (service_id)
    WHERE latency_critical IS NOT TRUE
)
