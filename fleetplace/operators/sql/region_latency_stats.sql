SELECT region1, round_even(avg(reading), 2) AS avg_latency_ms, round_even(min(reading), 2) AS min_latency_ms,
       round_even(max(reading), 2) AS max_latency_ms, round_even(stddev_samp(reading), 2) AS std_latency_ms
FROM (SELECT *, if(isnan(latency_ms), NULL, latency_ms) AS reading FROM regional_latency)
WHERE region1 IS NOT NULL
GROUP BY region1
ORDER BY region1
