WITH stats AS (
    SELECT service_id, region, date_trunc('week', timestamp)::DATE AS week_start, avg(requests) AS avg_requests,
           stddev_samp(requests) AS std_requests, max(requests) AS max_requests,
           stddev_samp(requests) / nullif(avg(requests) + 1, 0) AS cv_requests
    FROM traffic_patterns GROUP BY ALL
),
outbound AS (
    SELECT region1 AS region, date_trunc('week', timestamp)::DATE AS week_start, avg(latency_ms) AS avg_outbound_latency
    FROM regional_latency WHERE NOT isnan(latency_ms) GROUP BY ALL
),
records AS (
    SELECT week_start, avg_latency_ms,
           coalesce(nullif(COLUMNS(['memory_mb', 'cpu_cores', 'dependencies', 'avg_requests', 'std_requests',
               'max_requests', 'cv_requests', 'avg_outbound_latency', 'instances'])::DOUBLE, 'NaN'), 0)
    FROM (SELECT *, date_trunc('week', timestamp)::DATE AS week_start FROM service_placement)
    LEFT JOIN services USING (service_id)
    LEFT JOIN stats USING (service_id, region, week_start)
    LEFT JOIN outbound USING (region, week_start)
    WHERE week_start IS NOT NULL
),
readings AS (
    UNPIVOT (FROM records WHERE isfinite(COLUMNS(* EXCLUDE week_start)))
    ON COLUMNS(* EXCLUDE week_start) INTO NAME variable VALUE value
),
baseline AS (SELECT variable, value FROM readings WHERE week_start = (SELECT min(week_start) FROM readings)),
later AS (FROM readings WHERE week_start > (SELECT min(week_start) FROM readings)),
pooled AS (
    SELECT *, 1 AS own FROM later
    UNION ALL SELECT *, 0 FROM (SELECT DISTINCT week_start FROM later), baseline
),
strips AS (
    SELECT *, (lead(value, 1, value) OVER rising - value)
              * abs(sum(own) OVER rising / sum(own) OVER whole - sum(1 - own) OVER rising / sum(1 - own) OVER whole) AS area
    FROM pooled
    WINDOW whole AS (PARTITION BY week_start, variable), rising AS (PARTITION BY week_start, variable ORDER BY value)
)
SELECT week_start, variable, count(*) FILTER (own = 1) AS num_rows, avg(value) FILTER (own = 1) AS mean_value,
       avg(value) FILTER (own = 0) AS baseline_mean, sum(area) AS distance,
       distance / if(count(DISTINCT value) FILTER (own = 0) > 1, stddev_pop(value) FILTER (own = 0), 1) AS drift_score,
       drift_score > 0.1 AS is_drifted
FROM strips
GROUP BY week_start, variable
