SELECT
    scenario, r.variant_id, r.region_id, region_name, run_id, model_year, hour_no,
    make_timestamp(model_year, 1, 1, 0, 0, 0) + to_hours(hour_no - 1) AS hour_start,
    if(isnan(price), NULL, price) AS price,
    if(isnan(markup), NULL, markup) AS markup,
    if(isnan(start_cost), NULL, start_cost) AS start_cost,
    if(isnan(low_cut), NULL, low_cut) AS low_cut,
    if(isnan(price + markup + start_cost + low_cut), NULL, (price + markup + start_cost) * low_cut)
        AS final_price
FROM region_results AS r
LEFT JOIN market_regions USING (region_id)
JOIN low_cut_factors USING (model_year, hour_no)
WHERE hour_no BETWEEN 1 AND 8760 AND model_year BETWEEN 2023 AND 2050
