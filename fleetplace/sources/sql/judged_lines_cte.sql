layouts(table_name, names, kinds) AS (
    VALUES ('services',
            ['service_id', 'service_name', 'memory_mb', 'cpu_cores', 'latency_critical', 'traffic_volume_rps',
             'dependencies'],
            ['integer', 'text', 'integer', 'double', 'boolean', 'integer', 'integer']),
           ('regional_latency',
            ['region1', 'region2', 'latency_ms', 'timestamp'],
            ['text', 'text', 'double', 'time']),
           ('traffic_patterns',
            ['service_id', 'region', 'hour', 'requests', 'timestamp'],
            ['integer', 'text', 'integer', 'integer', 'time']),
           ('service_placement',
            ['service_id', 'region', 'timestamp', 'instances', 'avg_latency_ms', 'error_rate'],
            ['integer', 'text', 'time', 'integer', 'double', 'double'])
),
pieces AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw
    FROM csv_lines LEFT JOIN layouts USING (table_name)
    WHERE line_no <> 1 AND line_text <> ''
),
split AS (
    SELECT *, array_to_string(raw, ',') = line_text AND len(raw) = len(names) AS is_complete,
           [nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '') FOR x IN raw] AS f
    FROM pieces
),
misfits AS (
    SELECT file_name, line_no, arg_min(name, place) AS bad_column
    FROM (
        SELECT file_name, line_no, unnest(f) AS x, unnest(names) AS name, unnest(kinds) AS kind,
               generate_subscripts(f, 1) AS place
        FROM split
        WHERE is_complete
    )
    WHERE x IS NOT NULL AND NOT CASE kind
        WHEN 'integer' THEN x SIMILAR TO '-?[0-9]+' AND try_cast(x AS BIGINT) IS NOT NULL
        WHEN 'double' THEN x SIMILAR TO 'NaN|-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?'
        WHEN 'boolean' THEN lower(x) IN ('true', 'false')
        WHEN 'time' THEN x SIMILAR TO '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'
                         AND x NOT LIKE '0000%' AND try_cast(x AS TIMESTAMP) IS NOT NULL
        ELSE true END
    GROUP BY ALL
),
judged AS MATERIALIZED (
    SELECT file_name, line_no, table_name, line_text, f, bad_column,
           CASE WHEN names IS NULL THEN 'unknown_table'
                WHEN is_complete IS NOT TRUE THEN 'field_count'
                WHEN bad_column IS NOT NULL THEN 'bad_value' END AS reason
    FROM split LEFT JOIN misfits USING (file_name, line_no)
),
new_services AS (
    SELECT file_name, line_no, try_cast(f[1] AS BIGINT) AS service_id, f[2] AS service_name,
           try_cast(f[3] AS BIGINT) AS memory_mb, nullif(try_cast(f[4] AS DOUBLE), 'NaN') AS cpu_cores,
           lower(f[5]) = 'true' AS latency_critical, try_cast(f[6] AS BIGINT) AS traffic_volume_rps,
           try_cast(f[7] AS BIGINT) AS dependencies
    FROM judged
    WHERE table_name = 'services' AND reason IS NULL
),
new_latency AS (
    SELECT f[1] AS region1, f[2] AS region2, nullif(try_cast(f[3] AS DOUBLE), 'NaN') AS latency_ms,
           try_cast(f[4] AS TIMESTAMP) AS timestamp
    FROM judged
    WHERE table_name = 'regional_latency' AND reason IS NULL
),
new_traffic AS (
    SELECT file_name, line_no, try_cast(f[1] AS BIGINT) AS service_id, f[2] AS region,
           try_cast(f[3] AS BIGINT) AS hour, try_cast(f[4] AS BIGINT) AS requests,
           try_cast(f[5] AS TIMESTAMP) AS timestamp
    FROM judged
    WHERE table_name = 'traffic_patterns' AND reason IS NULL
),
new_placement AS (
    SELECT file_name, line_no, try_cast(f[1] AS BIGINT) AS service_id, f[2] AS region,
           try_cast(f[3] AS TIMESTAMP) AS timestamp, try_cast(f[4] AS BIGINT) AS instances,
           nullif(try_cast(f[5] AS DOUBLE), 'NaN') AS avg_latency_ms,
           nullif(try_cast(f[6] AS DOUBLE), 'NaN') AS error_rate
    FROM judged
    WHERE table_name = 'service_placement' AND reason IS NULL
),
new_catalog AS (
    SELECT * EXCLUDE (file_name, line_no)
    FROM new_services
    WHERE service_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY service_id ORDER BY file_name DESC, line_no DESC) = 1
)
