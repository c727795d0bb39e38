WITH
-- include operators/placed_days_cte
, planned AS (SELECT DISTINCT strategy, service_id, region, true AS is_planned FROM placement_plans),
running AS (
    SELECT strategy, service_id, region, instances, true AS is_running
    FROM (FROM placed QUALIFY day = max(day) OVER (PARTITION BY service_id))
    JOIN (SELECT DISTINCT strategy, service_id FROM planned) USING (service_id)
)
SELECT strategy, service_id, region,
       CASE WHEN is_planned AND is_running THEN 'keep' WHEN is_planned THEN 'add' ELSE 'remove' END AS action,
       instances AS current_instances
FROM planned FULL JOIN running USING (strategy, service_id, region)
