-- uses: hourly_prices
SELECT
    region_name, model_year, hour_no, count(*) AS n_scenarios, avg(price) AS mean_price,
    quantile_cont(price, 0.1) AS p10, quantile_cont(price, 0.5) AS p50,
    quantile_cont(price, 0.9) AS p90
FROM (
    SELECT region_name, model_year, hour_no, scenario, avg(final_price) AS price
    FROM hourly_prices
    WHERE region_name IS NOT NULL AND final_price IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
