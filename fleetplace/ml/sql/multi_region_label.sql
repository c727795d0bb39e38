SELECT *, (num_regions > 1)::INTEGER AS label
FROM (
-- include operators/regions_per_service
)
