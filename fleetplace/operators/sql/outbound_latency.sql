SELECT region1 AS region, avg(latency_ms) AS avg_outbound_latency
FROM regional_latency
WHERE region1 IS NOT NULL AND NOT isnan(latency_ms)
GROUP BY region1
