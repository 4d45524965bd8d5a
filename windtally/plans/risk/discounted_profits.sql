-- uses: plant_profitability
SELECT
    start_year, scenario, model_year, plant_id, technology || '_' || region_name AS tech_region,
    CASE
        WHEN technology IN ('wind_on', 'wind_off') AND model_year BETWEEN 2023 AND 2032 THEN 'a'
        WHEN technology IN ('wind_on', 'wind_off') AND model_year BETWEEN 2033 AND 2050 THEN 'b'
        ELSE shape
    END AS shape,
    profit_per_kw,
    profit_per_kw / pow(1.08, greatest(model_year - start_year, 0)) AS discounted_profit
FROM (SELECT *, unnest([2025, 2030]) AS start_year FROM plant_profitability)
