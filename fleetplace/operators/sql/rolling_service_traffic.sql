WITH daily AS (
    SELECT service_id, timestamp::DATE AS day, sum(requests)::BIGINT AS requests
    FROM traffic_patterns
    WHERE service_id IS NOT NULL AND requests IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
),
weeks AS (
    SELECT service_id, d.day, d.requests AS daily_requests,
           (sum(o.requests) FILTER (d.day - o.day BETWEEN 0 AND 6))::BIGINT AS week_requests,
           coalesce(sum(o.requests) FILTER (d.day - o.day BETWEEN 7 AND 13), 0)::BIGINT AS previous_week_requests
    FROM daily d JOIN daily o USING (service_id)
    GROUP BY ALL
)
SELECT *, CASE WHEN previous_week_requests > 0
               THEN 100 * (week_requests - previous_week_requests) / previous_week_requests END AS growth_pct
FROM weeks
