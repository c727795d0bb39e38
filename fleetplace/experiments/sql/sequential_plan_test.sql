WITH demand AS (SELECT service_id, region, timestamp::DATE AS day, avg(requests) AS w FROM traffic_patterns GROUP BY ALL),
outbound AS (
    SELECT region1 AS region, timestamp::DATE AS day, avg(latency_ms) AS l
    FROM regional_latency WHERE NOT isnan(latency_ms) GROUP BY ALL
),
latencies AS (
    SELECT strategy, service_id, day, sum(w * l) / sum(w) AS latency_ms
    FROM (SELECT DISTINCT * FROM placement_plans)
    JOIN demand USING (service_id, region)
    JOIN outbound USING (region, day)
    WHERE w > 0
    GROUP BY ALL
),
gains AS (
    SELECT t.strategy, day, count(*) AS num_services, round(avg(c.latency_ms - t.latency_ms), 6) AS gain_ms
    FROM latencies c JOIN latencies t USING (service_id, day)
    WHERE c.strategy = 'incumbent' AND t.strategy <> 'incumbent'
    GROUP BY ALL
),
looks AS (
    SELECT *, count(*) OVER so_far AS n, sum(gain_ms) OVER so_far AS s, sum(gain_ms ** 2) OVER so_far AS v,
           if(v = 0, 1, (1 - s * s / ((n + 1) * v)) ** (-n / 2) / sqrt(n + 1)) AS evidence
    FROM gains WINDOW so_far AS (PARTITION BY strategy ORDER BY day)
)
SELECT strategy, day, num_services, gain_ms, n AS num_days, if(p < 1e-300, 0, p) AS p_value, p < 0.05 AS is_significant
FROM (SELECT *, least(1, min(1 / evidence) OVER (PARTITION BY strategy ORDER BY day)) AS p FROM looks)
