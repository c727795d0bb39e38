demand AS (
    SELECT service_id, region, avg(requests) AS w
    FROM traffic_patterns
    WHERE service_id IS NOT NULL AND region IS NOT NULL AND requests IS NOT NULL
    GROUP BY ALL
),
outbound AS (
    SELECT region1 AS region, avg(latency_ms) AS l
    FROM regional_latency
    WHERE region1 IS NOT NULL AND NOT isnan(latency_ms)
    GROUP BY ALL
)
