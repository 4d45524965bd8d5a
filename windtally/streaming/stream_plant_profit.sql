-- uses: plant_profitability
SELECT scenario, model_year, plant_id, margin_sum, mean_capacity_mw, profit_per_kw
FROM plant_profitability
