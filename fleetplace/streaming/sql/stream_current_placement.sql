SELECT service_id, region, timestamp::DATE AS day, instances
FROM service_placement
WHERE service_id IS NOT NULL AND region IS NOT NULL AND timestamp IS NOT NULL
QUALIFY day = max(day) OVER (PARTITION BY service_id)
    AND row_number() OVER (PARTITION BY service_id, region ORDER BY timestamp DESC, instances DESC NULLS LAST) = 1
