SELECT
    scenario,
    CASE sheet WHEN 'PV_Vektor' THEN 'pv' WHEN 'Onshore_Vektor' THEN 'wind_on' ELSE 'wind_off' END
        AS tech,
    series,
    CASE
        WHEN regexp_matches(series, '^[0-9_]*ES') THEN series
        WHEN regexp_matches(series, 'IT_?[A-Za-z]')
            THEN 'IT' || regexp_extract(series, 'IT_?([A-Za-z]+)', 1)
        WHEN regexp_matches(series, '\bS[EO]?\d\d?\b')
            THEN regexp_extract(series, '\b(S[EO]?)\d\d?\b', 1)
        WHEN regexp_matches(series, '[A-Za-z]') THEN regexp_extract(series, '[A-Za-z]+')
        ELSE series
    END AS code,
    row_no AS hour_no,
    CASE
        WHEN regexp_full_match(cell, '[ \t\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r]*')
            AND isfinite(try_cast(cell AS DOUBLE))
        THEN try_cast(cell AS DOUBLE)
    END AS unavailability
FROM actual_vectors
WHERE row_no BETWEEN 1 AND 8760
    AND (
        sheet IN ('PV_Vektor', 'Offshore_Vektor')
        OR sheet = 'Onshore_Vektor' AND contains(series, 'ShpB')
    )
