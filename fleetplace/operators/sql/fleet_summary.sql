SELECT (SELECT count(*) FROM services) AS total_services,
       (SELECT count(DISTINCT region) FROM traffic_patterns) AS num_regions,
       (SELECT sum(requests)::BIGINT FROM traffic_patterns) AS total_traffic,
       (SELECT round(avg(latency_ms), 2) FROM regional_latency WHERE NOT isnan(latency_ms)) AS avg_latency
