WITH
-- include plans/ranked_regions_cte
SELECT service_id, slot AS region_rank, region, w AS avg_requests FROM busiest WHERE slot <= 3
