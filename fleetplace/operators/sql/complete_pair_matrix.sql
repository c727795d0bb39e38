SELECT region1, region2, min_ms, max_ms, origin
FROM (
    SELECT region AS region1, region AS region2, 2.0::DOUBLE AS min_ms, 2.0::DOUBLE AS max_ms,
           'self' AS origin, 1 AS precedence
    FROM cloud_regions
    UNION ALL SELECT region1, region2, min_ms, max_ms, 'forward', 2 FROM latency_bands
    UNION ALL SELECT region2, region1, min_ms, max_ms, 'reverse', 3 FROM latency_bands
)
WHERE region1 IN (SELECT region FROM cloud_regions) AND region2 IN (SELECT region FROM cloud_regions)
QUALIFY precedence = min(precedence) OVER (PARTITION BY region1, region2)
