WITH keyed(table_name, day, key) AS (
    SELECT 'services', NULL::DATE, [service_id::VARCHAR] FROM services
    UNION ALL SELECT 'traffic_patterns', timestamp::DATE, [service_id::VARCHAR] FROM traffic_patterns
    UNION ALL SELECT 'service_placement', timestamp::DATE, [service_id::VARCHAR] FROM service_placement
    UNION ALL SELECT 'regional_latency', timestamp::DATE, [region1, region2] FROM regional_latency
),
per_key AS (
    SELECT table_name, day, list_count(key) = len(key) AS has_key, count(*) AS n
    FROM keyed
    GROUP BY table_name, day, key
)
SELECT table_name, day, sum(n)::BIGINT AS row_count, coalesce(sum(n) FILTER (NOT has_key), 0)::BIGINT AS keyless_rows,
       count(*) FILTER (has_key) AS num_keys, coalesce(max(n) FILTER (has_key), 0) AS max_key_rows
FROM per_key
GROUP BY table_name, day
