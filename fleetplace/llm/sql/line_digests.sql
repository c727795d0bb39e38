WITH lines AS (
    SELECT doc_id, place, line,
           translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS line
          FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents))
),
keys AS (SELECT key, key <> '' AND count(DISTINCT doc_id) >= 10 AS is_shared FROM lines GROUP BY key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_shared) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_shared), '')) AS kept_sha256
FROM lines JOIN keys USING (key)
GROUP BY doc_id
