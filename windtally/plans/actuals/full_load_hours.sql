-- uses: actuals_vs_scenario
SELECT
    scenario, tech, series, code, zone_name, 8760 - model_sum AS model_hours,
    8760 - actual_sum AS actual_hours, actual_sum - model_sum AS hours_diff
FROM actuals_vs_scenario
