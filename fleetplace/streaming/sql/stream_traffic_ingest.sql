SELECT DISTINCT *, timestamp::DATE AS day
FROM traffic_patterns
WHERE service_id IS NOT NULL AND region IS NOT NULL AND timestamp IS NOT NULL AND requests >= 0
