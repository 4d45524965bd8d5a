-- uses: region_result_scan
SELECT
    scenario, region_name, count(price) AS n_prices, avg(price) AS mean_price,
    var_samp(price) AS variance_price, quantile_cont(price, 0.5) AS median_price,
    max(price) AS max_price, min(price) AS min_price
FROM region_result_scan JOIN market_regions USING (region_id)
WHERE hour_no BETWEEN 1 AND 8760 AND model_year BETWEEN 1901 AND 2099
GROUP BY ALL
