SELECT
    scenario,
    CASE
        WHEN plant_id IS NULL OR model_year IS NULL OR hour_no IS NULL THEN 'missing_key'
        WHEN hour_no NOT BETWEEN 1 AND 8760 THEN 'bad_hour'
        WHEN model_year NOT BETWEEN 2023 AND 2050 THEN 'bad_year'
        WHEN selected IS NULL THEN 'unknown_plant'
        WHEN isnan(capacity_mw + dispatch_mw + var_cost) IS NOT false THEN 'missing_measure'
        WHEN capacity_mw <= 0 THEN 'no_capacity'
        WHEN dispatch_mw < 0 OR dispatch_mw > capacity_mw THEN 'bad_dispatch'
        ELSE 'ok'
    END AS verdict,
    count(*) AS n_rows
FROM plant_results LEFT JOIN plants USING (plant_id)
GROUP BY ALL
