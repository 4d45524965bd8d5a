-- uses: raw_prices
SELECT
    scenario, region_name, count(price) AS n_prices, avg(price) AS mean_price,
    var_samp(price) AS variance_price, quantile_cont(price, 0.5) AS median_price,
    max(price) AS max_price, min(price) AS min_price
FROM raw_prices
GROUP BY ALL
