WITH
-- include operators/banded_probes_cte
, congested AS (
    SELECT region, date_trunc('hour', timestamp) AS hour
    FROM (SELECT *, unnest([region1, region2]) AS region FROM probes WHERE region1 <> region2 AND max_ms IS NOT NULL)
    GROUP BY ALL
    HAVING 2 * count(*) FILTER (latency_ms > max_ms) > count(*)
),
episodes AS (
    SELECT region, min(hour) AS episode_start, max(hour) + INTERVAL 1 HOUR AS episode_end
    FROM (SELECT *, hour - to_hours(row_number() OVER (PARTITION BY region ORDER BY hour)) AS run FROM congested)
    GROUP BY region, run
),
bad_days AS (
    SELECT DISTINCT service_id, region, timestamp::DATE AS day
    FROM service_placement
    WHERE service_id IS NOT NULL AND region IS NOT NULL AND timestamp IS NOT NULL AND error_rate > 0.05 AND error_rate <= 1
),
incidents AS (
    SELECT service_id, region, min(day) AS first_day, max(day) AS last_day
    FROM (SELECT *, day - row_number() OVER (PARTITION BY service_id, region ORDER BY day)::INT AS run FROM bad_days)
    GROUP BY service_id, region, run
)
SELECT incidents.*, episode_start, episode_end,
       if(episode_start IS NULL, 0, date_diff('hour', greatest(episode_start, first_day::TIMESTAMP),
                                              least(episode_end, (last_day + 1)::TIMESTAMP))) AS overlap_hours
FROM incidents
LEFT JOIN episodes ON episodes.region = incidents.region AND episode_start < last_day + 1 AND episode_end > first_day
