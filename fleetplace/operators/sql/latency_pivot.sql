-- For the 17 destinations below.
SELECT region1,
       avg(latency_ms) FILTER (region2 = 'aldor-east-1') AS aldor_east_1,
       avg(latency_ms) FILTER (region2 = 'aldor-east-2') AS aldor_east_2,
       avg(latency_ms) FILTER (region2 = 'aldor-north-1') AS aldor_north_1,
       avg(latency_ms) FILTER (region2 = 'aldor-west-1') AS aldor_west_1,
       avg(latency_ms) FILTER (region2 = 'brenn-central-1') AS brenn_central_1,
       avg(latency_ms) FILTER (region2 = 'brenn-north-1') AS brenn_north_1,
       avg(latency_ms) FILTER (region2 = 'brenn-south-1') AS brenn_south_1,
       avg(latency_ms) FILTER (region2 = 'brenn-west-1') AS brenn_west_1,
       avg(latency_ms) FILTER (region2 = 'cayru-east-1') AS cayru_east_1,
       avg(latency_ms) FILTER (region2 = 'cayru-north-1') AS cayru_north_1,
       avg(latency_ms) FILTER (region2 = 'cayru-south-1') AS cayru_south_1,
       avg(latency_ms) FILTER (region2 = 'cayru-west-1') AS cayru_west_1,
       avg(latency_ms) FILTER (region2 = 'dovai-east-1') AS dovai_east_1,
       avg(latency_ms) FILTER (region2 = 'dovai-south-1') AS dovai_south_1,
       avg(latency_ms) FILTER (region2 = 'dovai-west-9') AS dovai_west_9,
       avg(latency_ms) FILTER (region2 = 'eskel-central-1') AS eskel_central_1,
       avg(latency_ms) FILTER (region2 = 'eskel-south-1') AS eskel_south_1
FROM regional_latency
WHERE region1 IS NOT NULL AND region2 IS NOT NULL AND NOT isnan(latency_ms)
GROUP BY region1
ORDER BY region1
