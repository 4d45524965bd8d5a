WITH contents AS (
    SELECT
        file_path,
        list_filter(string_split(decode(file_bytes), e'\n'), lambda x: trim(x, e' \t\r') <> '')[11:]
            AS lines
    FROM study_files
    WHERE regexp_full_match(
        file_path, '[^/]+/regresults/[^/]*RegResults_(202[3-9]|20[34]\d|2050)_[^/]*\.dat'
    )
),
parsed AS (
    SELECT
        file_path, row_no,
        list_transform(
            string_split(line, ';'),
            lambda x: CASE
                WHEN regexp_full_match(x, '[ \t\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r]*')
                    AND isfinite(try_cast(x AS DOUBLE))
                THEN try_cast(x AS DOUBLE)
            END
        ) AS numbers,
        list_transform(numbers, lambda x: CASE WHEN x = floor(x) THEN x END) AS wholes
    FROM (
        SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS row_no
        FROM contents
    )
)
SELECT
    file_path, row_no, split_part(file_path, '/', 1) AS scenario,
    try_cast(wholes[1] AS BIGINT) AS variant_id,
    try_cast(wholes[2] AS BIGINT) AS region_id,
    try_cast(wholes[3] AS BIGINT) AS run_id,
    try_cast(wholes[4] AS INT) AS model_year,
    try_cast(wholes[5] AS INT) AS hour_no,
    numbers[6] AS price, numbers[8] AS markup, numbers[54] AS start_cost
FROM parsed
