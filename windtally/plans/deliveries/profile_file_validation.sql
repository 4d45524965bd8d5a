-- uses: profile_file_catalog
WITH region_files AS (
    SELECT file_path, string_split(decode(file_bytes), chr(10)) AS texts
    FROM setup_files
    WHERE regexp_full_match(
        file_path, '[^/]+/(unavailability_files_plus_special|shape_b_files)/[^/]*\.(?i:csv)'
    )
),
lines AS (
    SELECT 'zone' AS kind, file_path, scheme IS NULL AS misnamed, line_no, line_text
    FROM profile_lines JOIN profile_file_catalog USING (file_path)
    WHERE lower(file_path) LIKE '%.csv'
    UNION ALL
    SELECT 'region', file_path, false, generate_subscripts(texts, 1), unnest(texts)
    FROM region_files
),
numbered AS (
    SELECT
        kind, file_path,
        row_number() OVER (PARTITION BY kind, file_path ORDER BY line_no)
            - if(kind = 'zone', 11, 1) AS hour_no,
        list_transform(string_split(line_text, ','), lambda x: trim(x, e' \t\r')) AS fields
    FROM lines
    WHERE trim(line_text, e' \t\r') <> '' AND NOT misnamed
),
labels AS (
    SELECT kind, file_path, min(place) AS field_no
    FROM (SELECT *, generate_subscripts(fields, 1) AS place FROM numbered WHERE hour_no = 0)
    WHERE place > 2 AND fields[place] <> ''
    GROUP BY kind, file_path, regexp_replace(fields[place], '^(\d+)\.0$', '\1')
),
numbers AS (
    SELECT kind, file_path, count(*) AS n_values
    FROM numbered JOIN labels USING (kind, file_path)
    WHERE hour_no > 0
        AND regexp_full_match(fields[field_no], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast(fields[field_no] AS DOUBLE))
    GROUP BY ALL
)
SELECT
    kind, file_path,
    CASE
        WHEN misnamed THEN 'bad_name'
        WHEN last_hour IS NULL THEN 'empty'
        WHEN last_hour < 0 THEN 'no_header'
        WHEN n_labels IS NULL THEN 'no_scenarios'
        WHEN last_hour = 0 THEN 'no_data'
        WHEN n_values IS NULL THEN 'no_values'
        ELSE 'ok'
    END AS verdict,
    coalesce(n_labels, 0) AS n_scenarios,
    greatest(last_hour, 0) AS n_hours,
    n_scenarios * n_hours - coalesce(n_values, 0) AS n_bad_cells
FROM (SELECT DISTINCT kind, file_path, misnamed FROM lines)
LEFT JOIN (SELECT kind, file_path, max(hour_no) AS last_hour FROM numbered GROUP BY ALL)
    USING (kind, file_path)
LEFT JOIN (SELECT kind, file_path, count(*) AS n_labels FROM labels GROUP BY ALL)
    USING (kind, file_path)
LEFT JOIN numbers USING (kind, file_path)
