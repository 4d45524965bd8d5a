-- uses: profile_file_catalog
WITH numbered AS (
    SELECT
        file_path,
        row_number() OVER (PARTITION BY file_path ORDER BY line_no)::INT - 11 AS hour_no,
        list_transform(string_split(line_text, ','), lambda x: trim(x, e' \t\r')) AS fields
    FROM profile_lines
    WHERE trim(line_text, e' \t\r') <> ''
        AND file_path IN (SELECT file_path FROM profile_file_catalog WHERE scheme IS NOT NULL)
),
labels AS (
    SELECT file_path, regexp_replace(fields[place], '^(\d+)\.0$', '\1') AS scenario,
        min(place) AS field_no
    FROM (SELECT *, generate_subscripts(fields, 1) AS place FROM numbered WHERE hour_no = 0)
    WHERE place > 2 AND fields[place] <> ''
    GROUP BY ALL
)
SELECT
    file_path, scenario, hour_no, fields[1] AS id1, fields[2] AS id2,
    CASE
        WHEN regexp_full_match(fields[field_no], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(fields[field_no] AS DOUBLE))
        THEN try_cast(fields[field_no] AS DOUBLE)
    END AS capacity_factor
FROM numbered JOIN labels USING (file_path)
WHERE hour_no > 0
