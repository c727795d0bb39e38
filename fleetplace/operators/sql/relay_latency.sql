WITH RECURSIVE links AS (
    SELECT timestamp::DATE AS day, region1, region2, avg(latency_ms) AS ms
    FROM regional_latency
    WHERE timestamp IS NOT NULL AND region1 <> region2 AND isfinite(latency_ms) AND latency_ms > 0
    GROUP BY ALL
),
walks AS (
    SELECT day, region1, region2, ms, 1 AS hops FROM links
    UNION ALL
    SELECT w.day, w.region1, l.region2, min(w.ms + l.ms), w.hops + 1
    FROM walks w JOIN links l ON l.day = w.day AND l.region1 = w.region2
    WHERE w.region1 <> l.region2 AND w.hops < (SELECT count(DISTINCT region1) FROM links)
    GROUP BY w.day, w.region1, l.region2, w.hops
)
SELECT day, region1, region2, walks.ms AS best_latency_ms, hops, links.ms AS direct_latency_ms
FROM walks LEFT JOIN links USING (day, region1, region2)
QUALIFY row_number() OVER (PARTITION BY day, region1, region2 ORDER BY walks.ms, hops) = 1
