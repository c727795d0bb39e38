WITH
-- include ml/featured_records_cte
SELECT * REPLACE (coalesce(if(isnan(avg_latency_ms), NULL, avg_latency_ms), 0) AS avg_latency_ms,
                  coalesce(if(isnan(error_rate), NULL, error_rate), 0) AS error_rate)
FROM records
