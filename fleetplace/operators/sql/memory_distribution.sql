SELECT memory_mb, count(*) AS num_services FROM services WHERE memory_mb IS NOT NULL GROUP BY ALL ORDER BY memory_mb
