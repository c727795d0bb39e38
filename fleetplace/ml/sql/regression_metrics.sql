WITH
-- include operators/placed_days_cte
, cells AS (
    SELECT a.region, a.latency_ms AS label, a.latency_ms - b.latency_ms AS miss
    FROM placed a JOIN placed b ON a.service_id = b.service_id AND a.region = b.region AND a.day = b.day + 1
    WHERE miss IS NOT NULL
)
SELECT region, count(*) AS num_cells, avg(miss * miss) AS mse, sqrt(avg(miss * miss)) AS rmse,
       avg(abs(miss)) AS mae,
       CASE WHEN count(DISTINCT label) > 1 THEN 1 - avg(miss * miss) / var_pop(label) END AS r2
FROM cells
GROUP BY region
