WITH spread AS (
-- include ml/multi_region_label
),
busy AS (
-- include ml/high_traffic_label
),
labelled AS (
    SELECT services.*, num_regions, spread.label AS spread_label, busy.label AS busy_label,
           count(DISTINCT spread.label) OVER () > 1 AS has_two_classes
    FROM services LEFT JOIN spread USING (service_id) JOIN busy USING (service_id)
)
SELECT service_id, memory_mb, cpu_cores, latency_critical, traffic_volume_rps, dependencies, num_regions,
       CASE WHEN has_two_classes THEN spread_label ELSE busy_label END AS label,
       CASE WHEN has_two_classes THEN 'multi_region' ELSE 'high_traffic' END AS label_kind
FROM labelled
