WITH
-- include plans/offers_cte
SELECT * FROM offers a
WHERE NOT EXISTS (
    FROM offers b
    WHERE b.service_id = a.service_id
      AND b.user_latency_ms <= a.user_latency_ms AND b.cost_per_request <= a.cost_per_request
      AND (b.user_latency_ms < a.user_latency_ms OR b.cost_per_request < a.cost_per_request)
)
