probes AS (
    SELECT p.*, coalesce(own.min_ms, back.min_ms) AS min_ms, coalesce(own.max_ms, back.max_ms) AS max_ms
    FROM regional_latency p
    LEFT JOIN latency_bands own ON own.region1 = p.region1 AND own.region2 = p.region2
    LEFT JOIN latency_bands back ON back.region1 = p.region2 AND back.region2 = p.region1
    WHERE p.region1 IS NOT NULL AND p.region2 IS NOT NULL AND timestamp IS NOT NULL
      AND isfinite(latency_ms) AND latency_ms >= 0
)
