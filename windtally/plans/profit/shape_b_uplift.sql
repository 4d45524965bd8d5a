-- uses: plant_profitability, shape_pairs
SELECT
    a_plant_id, b_plant_id, a.model_year, count(*) AS n_scenarios,
    count(*) FILTER (b.profit_per_kw > a.profit_per_kw) AS n_b_ahead,
    avg(a.profit_per_kw) AS mean_profit_a, avg(b.profit_per_kw) AS mean_profit_b,
    min(b.profit_per_kw - a.profit_per_kw) AS min_uplift,
    max(b.profit_per_kw - a.profit_per_kw) AS max_uplift
FROM shape_pairs
JOIN plant_profitability AS a ON a.plant_id = a_plant_id
JOIN plant_profitability AS b
    ON b.plant_id = b_plant_id AND b.scenario = a.scenario AND b.model_year = a.model_year
WHERE a.profit_per_kw IS NOT NULL AND b.profit_per_kw IS NOT NULL
GROUP BY ALL
