SELECT service_id, service_name, count(DISTINCT region) AS num_regions,
       round(avg(avg_latency_ms) FILTER (NOT isnan(avg_latency_ms)), 2) AS avg_latency_ms,
       round(avg(error_rate) FILTER (NOT isnan(error_rate)), 4) AS avg_error_rate
FROM services LEFT JOIN service_placement USING (service_id)
GROUP BY service_id, service_name
ORDER BY num_regions DESC, service_name NULLS FIRST, service_id
