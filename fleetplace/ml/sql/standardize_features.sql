-- For train_before 2025-03-31.
WITH matrix AS (
-- include ml/latency_feature_matrix
),
cells AS (
    UNPIVOT (
        SELECT *, row_number() OVER () AS record, coalesce(timestamp < DATE '2025-03-31', false) AS is_train
        FROM matrix
    )
    ON memory_mb, cpu_cores, dependencies, avg_requests, std_requests, max_requests, cv_requests,
       avg_outbound_latency, instances
    INTO NAME feature VALUE x
),
fitted AS (
    SELECT feature, avg(x) AS mean, CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS deviation
    FROM cells
    WHERE is_train
    GROUP BY feature
)
SELECT service_id, region, timestamp, is_train,
       max(z) FILTER (feature = 'memory_mb') AS z_memory_mb,
       max(z) FILTER (feature = 'cpu_cores') AS z_cpu_cores,
       max(z) FILTER (feature = 'dependencies') AS z_dependencies,
       max(z) FILTER (feature = 'avg_requests') AS z_avg_requests,
       max(z) FILTER (feature = 'std_requests') AS z_std_requests,
       max(z) FILTER (feature = 'max_requests') AS z_max_requests,
       max(z) FILTER (feature = 'cv_requests') AS z_cv_requests,
       max(z) FILTER (feature = 'avg_outbound_latency') AS z_avg_outbound_latency,
       max(z) FILTER (feature = 'instances') AS z_instances
FROM (SELECT *, (x - mean) / deviation AS z FROM cells LEFT JOIN fitted USING (feature))
GROUP BY record, service_id, region, timestamp, is_train
