WITH spread AS (
-- include ml/multi_region_label
),
cases AS (
    SELECT label, (latency_critical IS NOT TRUE)::INTEGER AS guess FROM services JOIN spread USING (service_id)
),
rates AS (
    SELECT class_name,
           (SELECT coalesce(avg((label = guess)::INTEGER), 0) FROM cases WHERE guess = class) AS p,
           (SELECT coalesce(avg((label = guess)::INTEGER), 0) FROM cases WHERE label = class) AS r,
           (SELECT count(*) FROM cases WHERE label = class) AS n
    FROM (VALUES (0, 'single_region'), (1, 'multi_region')) AS classes(class, class_name)
),
scores AS (SELECT class_name, p, r, 2 * p * r / nullif(p + r, 0) AS f, n FROM rates),
lines AS (
    FROM scores
    UNION ALL SELECT 'macro_avg', sum(p) / 2, sum(r) / 2, sum(f) / 2, sum(n) FROM scores
    UNION ALL
    SELECT 'weighted_avg', sum(p * n) / nullif(sum(n), 0), sum(r * n) / nullif(sum(n), 0),
           sum(f * n) / nullif(sum(n), 0), sum(n)
    FROM scores
)
SELECT class_name, coalesce(p, 0) AS "precision", coalesce(r, 0) AS recall, coalesce(f, 0) AS f1,
       n::BIGINT AS support, (SELECT coalesce(avg((label = guess)::INTEGER), 0) FROM cases) AS accuracy
FROM lines
