SELECT region1, region2, round(avg(latency_ms), 2) AS avg_latency_ms
FROM regional_latency
WHERE NOT isnan(latency_ms)
GROUP BY region1, region2
HAVING avg(latency_ms) > 100
ORDER BY avg_latency_ms DESC, region1 NULLS FIRST, region2 NULLS FIRST
