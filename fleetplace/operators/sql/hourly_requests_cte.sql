hourly AS (
    SELECT service_id, region, date_trunc('hour', timestamp) AS hour_start, sum(requests)::BIGINT AS requests
    FROM traffic_patterns
    WHERE service_id IS NOT NULL AND region IS NOT NULL AND requests IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
)
