SELECT region1, region2, round(avg(reading), 2) AS avg_latency_ms, round(min(reading), 2) AS min_latency_ms,
       round(max(reading), 2) AS max_latency_ms, count(*) AS samples
FROM (SELECT *, if(isnan(latency_ms), NULL, latency_ms) AS reading FROM regional_latency)
GROUP BY region1, region2
ORDER BY region1 NULLS FIRST, region2 NULLS FIRST
