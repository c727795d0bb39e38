-- include operators/outbound_latency
ORDER BY avg_outbound_latency, region
LIMIT 2
