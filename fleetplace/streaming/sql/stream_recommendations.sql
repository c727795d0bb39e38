WITH
-- include plans/ranked_regions_cte
SELECT service_id, slot, region, score FROM ranked WHERE slot <= CASE WHEN is_critical THEN 2 ELSE 3 END
