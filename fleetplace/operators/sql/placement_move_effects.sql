WITH records AS (
    SELECT service_id, region, timestamp::DATE AS day, avg_latency_ms
    FROM service_placement
    WHERE service_id IS NOT NULL AND region IS NOT NULL AND timestamp IS NOT NULL
),
days AS (
    SELECT service_id, day, list(DISTINCT region) AS hosts,
           lag(list(DISTINCT region)) OVER (PARTITION BY service_id ORDER BY day) AS previous
    FROM records
    GROUP BY service_id, day
),
changes AS (
    SELECT service_id, day, [x FOR x IN previous IF NOT list_contains(hosts, x)] AS gone,
           [x FOR x IN hosts IF NOT list_contains(previous, x)] AS arrived
    FROM days
),
moves AS (
    SELECT gone[1] AS from_region, arrived[1] AS to_region,
           avg(avg_latency_ms) FILTER (region = gone[1] AND r.day BETWEEN c.day - 7 AND c.day - 1) AS before_ms,
           avg(avg_latency_ms) FILTER (region = arrived[1] AND r.day BETWEEN c.day AND c.day + 6) AS after_ms
    FROM changes c JOIN records r USING (service_id)
    WHERE len(gone) = 1 AND len(arrived) = 1 AND isfinite(avg_latency_ms)
    GROUP BY service_id, c.day, gone, arrived
)
SELECT from_region, to_region, count(*) AS num_moves,
       count(*) FILTER (round(after_ms - before_ms, 6) < 0) AS num_faster, avg(before_ms) AS mean_before_ms,
       avg(after_ms) AS mean_after_ms, avg(after_ms - before_ms) AS mean_change_ms
FROM moves
WHERE before_ms IS NOT NULL AND after_ms IS NOT NULL
GROUP BY from_region, to_region
