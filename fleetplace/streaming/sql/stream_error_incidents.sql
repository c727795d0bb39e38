WITH bad AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY service_id ORDER BY timestamp) + INTERVAL 36 HOUR
              AS follows_gap
    FROM service_placement
    WHERE service_id IS NOT NULL AND timestamp IS NOT NULL AND error_rate > 0.05 AND error_rate <= 1
)
SELECT service_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS bad_rows,
       count(DISTINCT region) AS num_regions, max(error_rate) AS max_error_rate
FROM (SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY service_id ORDER BY timestamp) AS gaps FROM bad)
GROUP BY service_id, gaps
