SELECT
    scenario, region_name, make_date(model_year, 1, 1) + (hour_no - 1) // 24 AS price_date,
    count(*) AS n_prices, avg(final_price) AS mean_price, min(final_price) AS min_price,
    max(final_price) AS max_price
FROM (
    SELECT scenario, region_name, model_year, hour_no,
        (price + markup + start_cost) * low_cut AS final_price
    FROM (SELECT DISTINCT * FROM region_results)
    JOIN market_regions USING (region_id)
    JOIN low_cut_factors USING (model_year, hour_no)
)
WHERE hour_no BETWEEN 1 AND 8760 AND model_year BETWEEN 2023 AND 2050 AND NOT isnan(final_price)
GROUP BY ALL
