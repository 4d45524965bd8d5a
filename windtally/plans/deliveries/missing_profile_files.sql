-- uses: profile_file_catalog
SELECT delivery, scheme, technology, string_agg(zone_name, ', ' ORDER BY zone_name) AS zones,
    count(*) AS n_zones
FROM (
    SELECT delivery, scheme, technology, zone_name
    FROM (SELECT DISTINCT delivery, scheme FROM profile_file_catalog), required_zone_series
    WHERE scheme IS NOT NULL
    EXCEPT
    SELECT delivery, scheme, technology, zone_name FROM profile_file_catalog WHERE selected
)
GROUP BY ALL
