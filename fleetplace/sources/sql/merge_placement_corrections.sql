WITH
-- include sources/judged_lines_cte
, winners AS (
    SELECT * EXCLUDE (file_name, line_no)
    FROM new_placement
    WHERE service_id IS NOT NULL AND region IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY service_id, region, timestamp ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, 'replaced' AS origin FROM winners SEMI JOIN service_placement USING (service_id, region, timestamp)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN service_placement USING (service_id, region, timestamp)
UNION ALL
SELECT *, 'stored' FROM service_placement ANTI JOIN winners USING (service_id, region, timestamp)
