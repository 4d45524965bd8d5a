-- uses: plant_profitability
SELECT
    *,
    CASE
        WHEN regexp_matches(lower(technology), 'pv|csp') THEN 'pv'
        WHEN contains(lower(technology), 'wind_on') THEN 'wind_on'
        WHEN contains(lower(technology), 'wind_off') THEN 'wind_off'
        ELSE lower(technology)
    END AS tech
FROM plant_profitability
WHERE region_name IS NOT NULL AND technology IS NOT NULL
