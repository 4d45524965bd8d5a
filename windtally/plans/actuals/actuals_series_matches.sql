-- uses: clean_actuals, zone_unavailability
SELECT
    tech, series, code, zone_name, technology,
    row_number() OVER (PARTITION BY tech, series ORDER BY zone_name DESC, technology DESC) = 1
        AS chosen
FROM (SELECT DISTINCT tech, series, code FROM clean_actuals)
JOIN (SELECT DISTINCT tech, zone_name, technology FROM zone_unavailability WHERE target_year = 2025)
    USING (tech)
WHERE contains(zone_name, code)
