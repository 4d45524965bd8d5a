WITH parsed AS (
    SELECT
        tech, row_no,
        list_transform(
            [replace(a_text, ',', '.'), replace(b_text, ',', '.')],
            lambda x: CASE
                WHEN regexp_full_match(x, '[ \t\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r]*')
                    AND isfinite(try_cast(x AS DOUBLE))
                THEN try_cast(x AS DOUBLE)
            END
        ) AS knot
    FROM transfer_curves
    WHERE row_no <> 0
)
SELECT tech, row_no, knot[1] AS a, knot[2] AS b
FROM parsed AS here
WHERE knot[1] IS NOT NULL
    AND NOT EXISTS (
        SELECT 1 FROM parsed
        WHERE tech = here.tech AND row_no < here.row_no AND knot[1] <= here.knot[1]
    )
