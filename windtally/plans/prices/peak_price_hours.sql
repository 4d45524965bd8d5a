-- uses: hourly_prices
SELECT
    region_name, model_year,
    row_number() OVER (
        PARTITION BY region_name, model_year ORDER BY max(final_price) DESC, scenario, hour_no
    )::INT AS position,
    scenario, hour_no, hour_start, max(final_price) AS final_price
FROM hourly_prices
WHERE region_name IS NOT NULL AND final_price IS NOT NULL
GROUP BY region_name, model_year, scenario, hour_no, hour_start
QUALIFY position <= 10
