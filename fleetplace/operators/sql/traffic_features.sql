SELECT service_id, region, avg(requests) AS avg_requests, stddev_samp(requests) AS std_requests,
       max(requests) AS max_requests, count(hour) AS num_hours,
       stddev_samp(requests) / nullif(avg(requests) + 1, 0) AS cv_requests
FROM traffic_patterns
WHERE service_id IS NOT NULL AND region IS NOT NULL
GROUP BY service_id, region
