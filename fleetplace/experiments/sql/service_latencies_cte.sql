-- include operators/mean_demand_cte
, latencies AS (
    SELECT strategy, service_id, round(sum(w * l) / sum(w), 6) AS latency_ms
    FROM (SELECT DISTINCT * FROM placement_plans)
    JOIN demand USING (service_id, region)
    JOIN outbound USING (region)
    WHERE w > 0
    GROUP BY ALL
),
gains AS (
    SELECT t.strategy, service_id, round(c.latency_ms - t.latency_ms, 6) AS gain_ms
    FROM latencies c JOIN latencies t USING (service_id)
    WHERE c.strategy = 'incumbent' AND t.strategy <> 'incumbent'
)
