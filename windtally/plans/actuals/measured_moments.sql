-- uses: actuals_series_matches
SELECT
    scenario, tech, series, code, zone_name, technology,
    coalesce(sum(unavailability), 0) AS actual_sum, avg(unavailability) AS actual_mean,
    var_samp(unavailability) AS actual_variance
FROM clean_actuals JOIN actuals_series_matches USING (tech, series, code)
WHERE chosen
GROUP BY ALL
