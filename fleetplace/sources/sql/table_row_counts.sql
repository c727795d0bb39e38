SELECT 'services' AS table_name, count(*) AS row_count FROM services
UNION ALL SELECT 'regional_latency', count(*) FROM regional_latency
UNION ALL SELECT 'traffic_patterns', count(*) FROM traffic_patterns
UNION ALL SELECT 'service_placement', count(*) FROM service_placement
