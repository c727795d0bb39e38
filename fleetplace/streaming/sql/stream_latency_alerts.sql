WITH
-- include operators/banded_probes_cte
SELECT region1, region2, window_start, count(*) AS samples, avg(latency_ms) AS avg_latency_ms,
       coalesce(max_ms, 100) AS limit_ms
FROM (
    SELECT *, time_bucket(INTERVAL 3 HOUR, timestamp) - to_hours(unnest([0, 3])) AS window_start FROM probes
)
GROUP BY region1, region2, window_start, max_ms
HAVING avg(latency_ms) > coalesce(max_ms, 100)
