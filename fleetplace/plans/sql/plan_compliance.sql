WITH hosts AS (SELECT DISTINCT region AS host FROM placement_plans),
-- include plans/routes_cte
, needs AS (
    SELECT service_id, if(isfinite(cpu_cores) AND cpu_cores > 0, cpu_cores, 0) AS cores, greatest(memory_mb, 0) AS mb,
           greatest(instances, 1) AS instances, greatest(min_regions, 1) AS min_regions,
           if(isfinite(latency_budget_ms) AND latency_budget_ms > 0, latency_budget_ms, NULL) AS budget_ms
    FROM services LEFT JOIN service_requirements USING (service_id)
),
lines AS (SELECT DISTINCT strategy, service_id, region AS host FROM placement_plans),
latencies AS (
    SELECT strategy, service_id, round(sum(w * p) / sum(w), 6) AS latency_ms
    FROM (SELECT strategy, service_id, region, w, min(p) AS p
          FROM lines JOIN routes USING (service_id, host) GROUP BY ALL)
    GROUP BY ALL
),
regions AS (
    SELECT strategy, host, round(sum(instances * cores), 6) AS cores, sum(instances * mb) AS mb,
           (SELECT coalesce(sum(cpu_cores), 0) FROM capacity_pools
            WHERE region = host AND isfinite(cpu_cores) AND cpu_cores > 0) AS most_cores,
           (SELECT coalesce(sum(memory_mb), 0) FROM capacity_pools WHERE region = host AND memory_mb > 0) AS most_mb
    FROM lines JOIN needs USING (service_id)
    GROUP BY strategy, host
)
SELECT strategy, 'redundancy' AS rule, service_id, NULL::VARCHAR AS region, count(host)::DOUBLE AS actual,
       min_regions::DOUBLE AS bound
FROM (FROM needs, (SELECT DISTINCT strategy FROM lines)) LEFT JOIN lines USING (strategy, service_id)
GROUP BY strategy, service_id, min_regions
HAVING count(host) < min_regions
UNION ALL
SELECT strategy, 'latency', service_id, NULL, latency_ms, budget_ms
FROM latencies JOIN needs USING (service_id)
WHERE latency_ms > budget_ms
UNION ALL SELECT strategy, 'cpu', NULL, host, cores, most_cores FROM regions WHERE cores > most_cores
UNION ALL SELECT strategy, 'memory', NULL, host, mb, most_mb FROM regions WHERE mb > most_mb
