WITH expected AS (
-- include operators/complete_pair_matrix
)
SELECT region1, region2, min_ms, max_ms, origin, count(latency_ms) AS samples,
       avg(latency_ms) AS avg_latency_ms, max(timestamp) AS last_probed_at,
       CASE WHEN count(latency_ms) = 0 THEN 'unprobed'
            WHEN avg(latency_ms) > max_ms THEN 'slower'
            WHEN avg(latency_ms) < min_ms THEN 'faster'
            ELSE 'as_expected' END AS status
FROM expected
LEFT JOIN (FROM regional_latency WHERE isfinite(latency_ms) AND latency_ms >= 0) USING (region1, region2)
GROUP BY region1, region2, min_ms, max_ms, origin
