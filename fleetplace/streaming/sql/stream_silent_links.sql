WITH probes AS (
    SELECT DISTINCT region1, region2, timestamp AS last_seen_at
    FROM regional_latency
    WHERE region1 IS NOT NULL AND region2 IS NOT NULL AND timestamp IS NOT NULL
      AND isfinite(latency_ms) AND latency_ms >= 0
)
SELECT *, lead(last_seen_at) OVER (PARTITION BY region1, region2 ORDER BY last_seen_at) AS resumed_at,
       date_diff('microsecond', last_seen_at, coalesce(resumed_at, max(last_seen_at) OVER ())) / 6e7 AS silent_minutes
FROM probes
QUALIFY silent_minutes > 120
