SELECT region1, region2, avg(reading) AS avg_latency, stddev_samp(reading) AS std_latency
FROM (SELECT *, if(isnan(latency_ms), NULL, latency_ms) AS reading FROM regional_latency)
WHERE region1 IS NOT NULL AND region2 IS NOT NULL
GROUP BY region1, region2
