-- uses: region_unavailability
WITH labels AS (
    SELECT DISTINCT region_name, technology, target_year, series_name, scenario
    FROM region_unavailability
),
hours AS (
    SELECT DISTINCT region_name, technology, target_year, series_name, hour_no
    FROM region_unavailability
)
SELECT region_name, technology, target_year, series_name, 1 AS line_no,
    'Hour,' || string_agg(scenario, ',' ORDER BY scenario) AS line_text
FROM labels
GROUP BY ALL
UNION ALL
SELECT
    region_name, technology, target_year, series_name,
    1 + row_number() OVER (PARTITION BY region_name, technology, target_year ORDER BY hour_no)::INT,
    hour_no || ',' || string_agg(
        coalesce(replace(printf('%.4f', unavailability), '-0.0000', '0.0000'), ''),
        ',' ORDER BY scenario
    )
FROM hours
JOIN labels USING (region_name, technology, target_year, series_name)
LEFT JOIN region_unavailability
    USING (region_name, technology, target_year, series_name, scenario, hour_no)
GROUP BY region_name, technology, target_year, series_name, hour_no
