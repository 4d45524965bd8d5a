-- uses: hourly_prices
SELECT scenario, region_name, model_year, count(final_price) AS n_prices,
    avg(final_price) AS mean_price
FROM hourly_prices
WHERE region_name IS NOT NULL
GROUP BY ALL
