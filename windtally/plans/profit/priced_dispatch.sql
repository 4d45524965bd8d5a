-- uses: hourly_prices
SELECT
    scenario, plant_id, region_id, model_year, hour_no,
    if(isnan(capacity_mw), NULL, capacity_mw) AS capacity_mw,
    if(isnan(dispatch_mw), NULL, dispatch_mw) AS dispatch_mw,
    if(isnan(var_cost), NULL, var_cost) AS var_cost,
    final_price, hour_start IS NOT NULL AS has_price_row
FROM plant_results
JOIN plants USING (plant_id)
LEFT JOIN hourly_prices USING (scenario, region_id, model_year, hour_no)
WHERE selected AND region_id IS NOT NULL
