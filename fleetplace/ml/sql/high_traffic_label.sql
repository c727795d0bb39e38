SELECT service_id, traffic_volume_rps, median(traffic_volume_rps::DOUBLE) OVER () AS median_rps,
       coalesce(traffic_volume_rps > median_rps, false)::INTEGER AS label
FROM services
