-- uses: region_unavailability, shape_b_profiles, plant_listings
SELECT row_no, plant_id, scenario, hour_no, unavailability
FROM (
    SELECT *, CASE WHEN tech IN ('wind_on', 'wind_off') THEN 'shape_a' ELSE '' END AS shape
    FROM region_unavailability
    UNION ALL BY NAME
    SELECT * FROM shape_b_profiles WHERE shape = 'shape_b'
)
JOIN plant_listings USING (region_name, tech, shape)
WHERE target_year = 2033
