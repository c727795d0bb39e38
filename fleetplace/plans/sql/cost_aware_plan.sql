WITH
-- include plans/offers_cte
SELECT service_id,
       row_number() OVER (
           PARTITION BY service_id
           ORDER BY CASE WHEN user_latency_ms <= 100 THEN [0, cost_per_request, user_latency_ms]
                         ELSE [1, user_latency_ms, cost_per_request] END, region
       )::INTEGER AS slot,
       region, user_latency_ms, cost_per_request, user_latency_ms <= 100 AS within_budget
FROM offers JOIN services USING (service_id)
QUALIFY slot <= CASE WHEN latency_critical THEN 2 ELSE 3 END
