WITH active AS (
    SELECT region_name, entry.*
    FROM (SELECT region_name, unnest(entries) AS entry FROM market_regions)
    WHERE entry.technology NOT IN ('Wind_Onshore', 'Wind_Offshore')
        OR entry.kwid_shape_a IS NOT NULL
)
SELECT
    region_name, technology, place::INT AS zone_order, zones[place].zone AS zone_name,
    'blend' AS mode, if(isnan(zones[place].weight), NULL, zones[place].weight) AS weight
FROM (SELECT *, generate_subscripts(zones, 1) AS place FROM active WHERE len(zones) > 1)
UNION ALL
SELECT region_name, technology, 1, source_zones[1], 'alias', 1
FROM active
WHERE coalesce(len(zones), 0) <= 1 AND len(source_zones) = 1 AND source_zones[1] IS NOT NULL
