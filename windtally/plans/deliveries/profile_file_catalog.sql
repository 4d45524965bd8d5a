-- uses: required_zone_series
WITH named AS (
    SELECT DISTINCT
        file_path,
        regexp_extract(file_path, '^(.*)/', 1) AS delivery,
        regexp_extract(
            file_path,
            '(?:^|/)[A-Z]+_(LFSolarPV|Wind_Onshore|Wind_Offshore|CSP_noStorage)_(\d{4})_([A-Z0-9]+)'
                || '_edition [\w. -]+\.(?i:csv)$',
            ['technology', 'target_year', 'zone_name']
        ) AS by_year,
        regexp_extract(
            file_path,
            '(?:^|/)([A-Z0-9]+)_CapacityFactors_(LFSolarPV|Solar PV farm|Wind_Onshore|Wind_Offshore'
                || '|CSP_noStorage|CSP_noStorage_0h_dispatched)_(\d{4})\.(?i:csv)$',
            ['zone_name', 'technology', 'target_year']
        ) AS by_ws
    FROM (SELECT DISTINCT file_path FROM profile_lines)
),
identified AS (
    SELECT
        file_path, delivery,
        CASE WHEN by_year.zone_name <> '' THEN 'year' WHEN by_ws.zone_name <> '' THEN 'ws' END
            AS scheme,
        nullif(by_year.technology || by_ws.technology, '') AS technology,
        try_cast(by_year.target_year || by_ws.target_year AS INT) AS target_year,
        nullif(by_year.zone_name || by_ws.zone_name, '') AS zone_name
    FROM named
)
SELECT
    identified.*,
    n_regions IS NOT NULL
        AND target_year = CASE scheme WHEN 'year' THEN 2033 ELSE 2035 END
        AND file_path = max(file_path) OVER (
            PARTITION BY delivery, scheme, technology, target_year, zone_name
        ) AS selected
FROM identified
LEFT JOIN required_zone_series USING (zone_name, technology)
