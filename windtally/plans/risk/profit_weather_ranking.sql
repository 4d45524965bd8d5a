-- uses: plant_profitability
SELECT
    plant_id, model_year, scenario, profit_per_kw,
    row_number() OVER (plant_year ORDER BY profit_per_kw, scenario)::INT AS position,
    position / count(*) OVER plant_year AS probability,
    max(profit_per_kw) OVER plant_year - profit_per_kw AS shortfall
FROM plant_profitability
WHERE profit_per_kw IS NOT NULL
WINDOW plant_year AS (PARTITION BY plant_id, model_year)
