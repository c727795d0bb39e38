SELECT latency_critical, count(*) AS num_rows
FROM services
WHERE latency_critical IS NOT NULL
GROUP BY ALL
ORDER BY num_rows DESC, latency_critical
