WITH probes AS (
    SELECT DISTINCT region1, region2, timestamp AS seen_at
    FROM regional_latency
    WHERE region1 IS NOT NULL AND region2 IS NOT NULL AND timestamp IS NOT NULL
      AND isfinite(latency_ms) AND latency_ms >= 0
), gaps AS (
    SELECT *, lead(seen_at) OVER (PARTITION BY region1, region2 ORDER BY seen_at) AS next_at,
           max(seen_at) OVER () AS latest, coalesce(next_at, latest) > seen_at + INTERVAL 120 MINUTE AS is_silence
    FROM probes
), sides AS (
    SELECT region1 AS region, 'outbound' AS direction, * FROM gaps
    UNION ALL
    SELECT region2, 'inbound', * FROM gaps
), moments AS (
    SELECT own.region, own.direction, moment, max(latest) AS latest, count(*) AS known,
           count(*) FILTER (is_silence) AS silent, 100 * silent >= 80 * known AS is_down
    FROM (SELECT DISTINCT region, direction, seen_at AS moment FROM sides) AS own
    JOIN sides ON sides.region = own.region AND sides.direction = own.direction
              AND seen_at <= moment AND moment < coalesce(next_at, 'infinity')
    GROUP BY own.region, own.direction, moment
), runs AS (
    SELECT *, min(moment) FILTER (NOT is_down) OVER (PARTITION BY region, direction ORDER BY moment DESC) AS ended_at
    FROM moments
)
SELECT region, direction, min(moment) AS began_at, ended_at,
       date_diff('microsecond', began_at, coalesce(ended_at, max(latest))) / 6e7 AS silent_minutes,
       max(silent) AS most_silent_links, max(known) AS known_links
FROM runs
WHERE is_down
GROUP BY region, direction, ended_at
HAVING silent_minutes > 120
