SELECT * FROM services ORDER BY traffic_volume_rps DESC NULLS LAST, service_id LIMIT 10
