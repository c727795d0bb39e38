WITH
-- include operators/placed_days_cte
, following AS (
    SELECT service_id, day, lead(day) OVER (PARTITION BY service_id ORDER BY day) AS next_day
    FROM (SELECT DISTINCT service_id, day FROM placed)
),
carried AS (
    SELECT service_id, region, next_day AS day, true AS was_there
    FROM placed JOIN following USING (service_id, day)
    WHERE next_day IS NOT NULL
)
SELECT day, region, count(*) FILTER (was_there IS NULL) AS added_services,
       count(*) FILTER (was_there AND is_there) AS kept_services,
       count(*) FILTER (is_there IS NULL) AS removed_services
FROM (SELECT *, true AS is_there FROM placed) FULL JOIN carried USING (service_id, region, day)
GROUP BY day, region
