WITH
-- include operators/placed_days_cte
,
-- include operators/hourly_requests_cte
, busy AS (
    SELECT service_id, region, list(requests ORDER BY requests)[(95 * count(*) + 99) // 100] AS p95
    FROM hourly
    GROUP BY ALL
)
SELECT service_id, region, instances, coalesce(p95, 0) AS p95_requests,
       greatest(ceil(p95_requests / (2000 * cpu_cores)), 1)::BIGINT AS needed_instances,
       (instances - needed_instances) * cpu_cores AS surplus_cores
FROM placed JOIN services USING (service_id) LEFT JOIN busy USING (service_id, region)
WHERE instances IS NOT NULL AND day = (SELECT max(day) FROM placed WHERE instances IS NOT NULL)
  AND isfinite(cpu_cores) AND cpu_cores > 0
