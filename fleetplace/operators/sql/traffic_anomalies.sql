WITH
-- include operators/hourly_requests_cte
, centred AS (
    SELECT *, count(*) OVER peers AS num_peers, median(requests::DOUBLE) OVER peers AS median_requests
    FROM hourly
    WINDOW peers AS (PARTITION BY service_id, region, hour(hour_start))
)
SELECT service_id, region, hour_start, requests, median_requests,
       median(abs(requests - median_requests))
           OVER (PARTITION BY service_id, region, hour(hour_start)) AS median_deviation,
       CASE WHEN requests > median_requests THEN 'spike' ELSE 'drop' END AS direction
FROM centred
QUALIFY num_peers >= 8 AND median_deviation > 0 AND abs(requests - median_requests) > 6 * median_deviation
