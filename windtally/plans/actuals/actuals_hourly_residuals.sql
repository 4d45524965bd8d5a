-- uses: actuals_series_matches
SELECT
    scenario, tech, series, hour_no, zone_name, z.unavailability AS modelled,
    a.unavailability AS actual, z.unavailability - a.unavailability AS residual
FROM clean_actuals AS a
JOIN actuals_series_matches USING (tech, series)
JOIN zone_unavailability AS z USING (tech, zone_name, technology, scenario, hour_no)
WHERE chosen AND target_year = 2025 AND residual IS NOT NULL
