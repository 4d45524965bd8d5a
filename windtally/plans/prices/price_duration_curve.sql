-- uses: hourly_prices
SELECT
    scenario, region_name, model_year,
    row_number() OVER (
        PARTITION BY scenario, region_name, model_year ORDER BY final_price DESC NULLS LAST
    )::INT AS position,
    final_price
FROM hourly_prices
WHERE region_name IS NOT NULL
