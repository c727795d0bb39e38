WITH
-- include sources/judged_lines_cte
SELECT service_id, region, count(*) AS samples, count(line_no) AS new_samples, avg(requests) AS avg_requests,
       stddev_samp(requests) AS std_requests, max(requests) AS max_requests
FROM (FROM traffic_patterns UNION ALL BY NAME FROM new_traffic)
WHERE service_id IS NOT NULL AND region IS NOT NULL AND requests IS NOT NULL
GROUP BY ALL
