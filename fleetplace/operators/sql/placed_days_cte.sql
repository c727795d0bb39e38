placed AS (
    SELECT service_id, region, timestamp::DATE AS day, max(instances) AS instances,
           avg(avg_latency_ms) FILTER (isfinite(avg_latency_ms)) AS latency_ms,
           avg(error_rate) FILTER (error_rate BETWEEN 0 AND 1) AS error_rate
    FROM service_placement
    WHERE service_id IS NOT NULL AND region IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY service_id, region, day
)
