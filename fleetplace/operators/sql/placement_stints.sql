WITH
-- include operators/placed_days_cte
, marked AS (
    SELECT *, CASE WHEN lag(day) OVER days IS DISTINCT FROM day - 1 THEN day END AS start
    FROM placed
    WINDOW days AS (PARTITION BY service_id, region ORDER BY day)
)
SELECT service_id, region, first_day, max(day) AS last_day, count(*) AS num_days,
       sum(coalesce(instances, 0))::BIGINT AS instance_days, max(coalesce(instances, 0)) AS max_instances
FROM (SELECT *, max(start) OVER (PARTITION BY service_id, region ORDER BY day) AS first_day FROM marked)
GROUP BY ALL
