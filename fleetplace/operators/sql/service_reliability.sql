WITH
-- include operators/placed_days_cte
, cells AS (
    SELECT *, 1 - sum(d * error_rate) OVER same_day / sum(d) OVER same_day AS day_availability
    FROM placed
    JOIN (
        SELECT service_id, region, timestamp::DATE AS day, sum(requests) AS d
        FROM traffic_patterns
        WHERE requests > 0
        GROUP BY ALL
    ) USING (service_id, region, day)
    WHERE error_rate IS NOT NULL AND latency_ms IS NOT NULL
    WINDOW same_day AS (PARTITION BY service_id, day)
)
SELECT service_id, sum(d)::BIGINT AS total_requests, sum(d * error_rate) AS failed_requests,
       1 - sum(d * error_rate) / sum(d) AS availability, sum(d * latency_ms) / sum(d) AS avg_latency_ms,
       count(DISTINCT day) FILTER (day_availability < 0.99) AS bad_days
FROM cells
GROUP BY service_id
