SELECT service_id, region, strategy FROM placement_plans
