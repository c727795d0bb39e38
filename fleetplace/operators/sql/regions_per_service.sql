SELECT service_id, count(DISTINCT region) AS num_regions
FROM service_placement
WHERE service_id IS NOT NULL
GROUP BY service_id
