WITH
-- include plans/ranked_regions_cte
SELECT region, l AS avg_outbound_latency, slot AS latency_rank, slot <= 2 AS is_selected FROM fastest
