SELECT strategy, count(*) AS total_placement_pairs, sum(avg_requests) AS total_requests,
       coalesce(sum(avg_requests * avg_latency), 0) / nullif(sum(avg_requests) + 1, 0) AS avg_latency_ms,
       coalesce(sum(cost), 0) AS total_cost,
       count(DISTINCT (service_id, region)) / count(DISTINCT service_id) AS redundancy_score,
       coalesce(sum(avg_requests * avg_latency) FILTER (latency_critical), 0)
           / nullif(coalesce(sum(avg_requests) FILTER (latency_critical), 0) + 1, 0)
           AS critical_services_latency_ms
FROM (
-- include plans/enrich_plan
)
GROUP BY strategy
