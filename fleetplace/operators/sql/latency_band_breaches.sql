WITH
-- include operators/banded_probes_cte
SELECT region1, region2, timestamp::DATE AS day, count(*) AS samples,
       count(*) FILTER (latency_ms > max_ms) AS above_band, count(*) FILTER (latency_ms < min_ms) AS below_band,
       greatest(max(latency_ms - max_ms), 0) AS worst_excess_ms
FROM probes
WHERE region1 <> region2 AND max_ms IS NOT NULL
GROUP BY ALL
