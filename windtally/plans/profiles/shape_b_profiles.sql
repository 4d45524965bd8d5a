-- uses: region_unavailability, transfer_curve_knots
WITH nearest AS (
    SELECT tech, unavailability, first(b ORDER BY abs(a - unavailability), a) AS b
    FROM (SELECT DISTINCT tech, unavailability FROM region_unavailability)
    JOIN transfer_curve_knots USING (tech)
    GROUP BY ALL
)
SELECT region_name, technology, target_year, scenario, hour_no, tech, 'shape_b' AS shape,
    b AS unavailability
FROM region_unavailability
SEMI JOIN (SELECT * FROM plant_map WHERE shapetype ILIKE '%a%') USING (region_name, tech)
LEFT JOIN nearest USING (tech, unavailability)
WHERE tech IN ('wind_on', 'wind_off')
UNION ALL
SELECT region_name, technology, target_year, scenario, hour_no, tech, NULL, unavailability
FROM region_unavailability
WHERE tech NOT IN ('wind_on', 'wind_off')
