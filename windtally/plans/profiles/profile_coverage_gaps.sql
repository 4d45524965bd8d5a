-- uses: listing_profiles
SELECT
    row_no, scenario, plant_id, region_name, tech,
    CASE
        WHEN row_no NOT IN (SELECT row_no FROM listing_profiles) THEN 'no_series'
        WHEN n_values IS NULL THEN 'no_scenario'
        WHEN n_values = 0 THEN 'no_values'
    END AS gap
FROM (
    SELECT *, unnest((SELECT list(DISTINCT scenario) FROM capacity_factors)) AS scenario
    FROM plant_listings
)
LEFT JOIN (
    SELECT row_no, scenario, count(unavailability) AS n_values FROM listing_profiles GROUP BY ALL
) USING (row_no, scenario)
WHERE gap IS NOT NULL
