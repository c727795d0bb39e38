WITH
-- include plans/ranked_regions_cte
SELECT k::INTEGER AS k, is_critical, count(*) AS total_placement_pairs, coalesce(sum(w), 0) AS total_requests,
       coalesce(sum(w * l), 0) / nullif(coalesce(sum(w), 0) + 1, 0) AS avg_latency_ms,
       coalesce(sum(w * cost_per_request), 0) AS total_cost
FROM ranked
JOIN range(1, 6) AS sizes(k) ON slot <= k
LEFT JOIN demand USING (service_id, region)
LEFT JOIN outbound USING (region)
LEFT JOIN cloud_regions USING (region)
GROUP BY ALL
