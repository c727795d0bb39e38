-- include operators/mean_demand_cte
, links AS (
    SELECT region1 AS region, region2 AS host, avg(latency_ms) AS measured
    FROM regional_latency
    WHERE region1 IS NOT NULL AND region2 IS NOT NULL AND NOT isnan(latency_ms)
    GROUP BY ALL
),
routes AS (
    SELECT service_id, region, w, host,
           coalesce(measured, CASE WHEN region = host THEN 2 END, (SELECT max(measured) FROM links), 2) AS p
    FROM (FROM demand, hosts WHERE w > 0)
    LEFT JOIN links USING (region, host)
)
