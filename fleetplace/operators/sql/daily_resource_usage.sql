WITH
-- include operators/placed_days_cte
SELECT day, region, count(*) AS deployments, coalesce(sum(instances), 0)::BIGINT AS instances,
       coalesce(sum(instances * cpu_cores) FILTER (isfinite(cpu_cores)), 0) AS cpu_cores,
       coalesce(sum(instances * memory_mb), 0)::BIGINT AS memory_mb,
       coalesce(sum(instances) FILTER (isfinite(cpu_cores) IS NOT TRUE OR memory_mb IS NULL), 0)::BIGINT
           AS unsized_instances
FROM placed LEFT JOIN services USING (service_id)
GROUP BY day, region
