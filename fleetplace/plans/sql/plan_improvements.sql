WITH metrics AS (
-- include plans/plan_metrics
)
SELECT t.strategy,
       100 * (c.avg_latency_ms - t.avg_latency_ms) / nullif(c.avg_latency_ms, 0) AS latency_reduction_pct,
       100 * (c.total_cost - t.total_cost) / nullif(c.total_cost, 0) AS cost_reduction_pct,
       100 * (c.critical_services_latency_ms - t.critical_services_latency_ms)
           / nullif(c.critical_services_latency_ms + 1, 0) AS critical_latency_reduction_pct
FROM metrics c JOIN metrics t ON c.strategy = 'incumbent' AND t.strategy <> 'incumbent'
