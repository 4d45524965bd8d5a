SELECT zone_name, entry.technology, count(DISTINCT region_id) AS n_regions
FROM (
    SELECT region_id, entry, unnest(entry.source_zones) AS zone_name
    FROM (SELECT region_id, unnest(entries) AS entry FROM market_regions)
)
WHERE zone_name IS NOT NULL
    AND CASE
        WHEN entry.technology IN ('Wind_Onshore', 'Wind_Offshore')
            THEN entry.kwid_shape_a IS NOT NULL
        WHEN entry.technology IN (
            'LFSolarPV', 'Solar PV farm', 'CSP_noStorage', 'CSP_noStorage_0h_dispatched'
        ) THEN entry.kwid IS NOT NULL
        ELSE true
    END
GROUP BY ALL
