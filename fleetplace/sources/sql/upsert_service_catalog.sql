WITH
-- include sources/judged_lines_cte
, changed AS (FROM new_catalog EXCEPT FROM services)
SELECT *, CASE WHEN service_id IN (SELECT service_id FROM services) THEN 'updated' ELSE 'inserted' END AS status
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM services ANTI JOIN changed USING (service_id)
