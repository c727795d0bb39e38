WITH
-- include operators/calendar_cte
SELECT service_id, region, requests, timestamp, c.hour, daypart, is_weekend, multiplier
FROM traffic_patterns
LEFT JOIN calendar c ON c.hour = hour(timestamp) AND is_weekend = (isodow(timestamp) >= 6)
