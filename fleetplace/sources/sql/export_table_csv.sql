SELECT service_id, region, date_trunc('second', timestamp) AS timestamp, instances,
       if(isnan(avg_latency_ms), NULL, avg_latency_ms) AS avg_latency_ms,
       if(isnan(error_rate), NULL, error_rate) AS error_rate
FROM service_placement
