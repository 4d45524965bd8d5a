-- uses: profile_file_cells, zone_weights, transfer_curve_knots, plant_listings
WITH zones AS (
    SELECT
        delivery, scheme, zone_name, technology, scenario, hour_no,
        round_even((1 - capacity_factor) * 10000, 0) / 10000 AS unavailability
    FROM profile_file_cells JOIN profile_file_catalog USING (file_path)
    WHERE selected
),
feeds AS (
    SELECT
        *,
        zone_order = min(zone_order) OVER (PARTITION BY delivery, scheme, region_name, technology)
            AS leads
    FROM zone_weights
    JOIN (SELECT DISTINCT delivery, scheme, zone_name, technology FROM zones)
        USING (zone_name, technology)
),
points AS (
    SELECT delivery, scheme, region_name, technology, scenario, hour_no
    FROM feeds JOIN zones USING (delivery, scheme, zone_name, technology)
    WHERE leads
),
regions AS (
    SELECT
        delivery, scheme, region_name, scenario, hour_no,
        CASE
            WHEN technology = 'Wind_Onshore' THEN 'wind_on'
            WHEN technology = 'Wind_Offshore' THEN 'wind_off'
            WHEN technology LIKE 'CSP%' THEN 'csp'
            ELSE 'pv'
        END AS tech,
        round_even(
            list_reduce(list(unavailability * weight ORDER BY zone_order), lambda a, b: a + b)
                * 10000,
            0
        ) / 10000 AS x
    FROM points
    JOIN feeds USING (delivery, scheme, region_name, technology)
    LEFT JOIN zones USING (delivery, scheme, zone_name, technology, scenario, hour_no)
    GROUP BY delivery, scheme, region_name, technology, scenario, hour_no
),
nearest AS (
    SELECT tech, x, first(b ORDER BY abs(a - x), a) AS b
    FROM (SELECT DISTINCT tech, x FROM regions) JOIN transfer_curve_knots USING (tech)
    GROUP BY ALL
)
SELECT
    scheme, delivery, scenario, 1003::BIGINT AS variant_id, plant_id, hour_no,
    round_even(CASE WHEN shape = 'shape_b' THEN b ELSE x END * 10000, 0) / 10000 AS unavailability,
    '' AS rid
FROM regions
JOIN plant_listings USING (region_name, tech)
LEFT JOIN nearest USING (tech, x)
WHERE CASE WHEN tech LIKE 'wind%' THEN shape IN ('shape_a', 'shape_b') ELSE shape = '' END
