-- uses: zone_unavailability, zone_weights
WITH feeds AS (
    SELECT
        *,
        zone_order = min(zone_order) OVER (PARTITION BY region_name, technology, target_year)
            AS leads
    FROM zone_weights
    JOIN (SELECT DISTINCT zone_name, technology, target_year FROM zone_unavailability)
        USING (zone_name, technology)
),
points AS (
    SELECT region_name, technology, target_year, scenario, hour_no, tech
    FROM feeds JOIN zone_unavailability USING (zone_name, technology, target_year)
    WHERE leads
)
SELECT
    region_name, technology, target_year, scenario, hour_no, points.tech,
    concat_ws('_', points.tech, target_year, region_name,
        CASE WHEN points.tech IN ('wind_on', 'wind_off') THEN 'shape_a' END) AS series_name,
    round_even(
        list_reduce(list(unavailability * weight ORDER BY zone_order), lambda a, b: a + b) * 10000,
        0
    ) / 10000 AS unavailability
FROM points
JOIN feeds USING (region_name, technology, target_year)
LEFT JOIN zone_unavailability USING (zone_name, technology, target_year, scenario, hour_no)
GROUP BY region_name, technology, target_year, scenario, hour_no, points.tech
