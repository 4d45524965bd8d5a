SELECT
    scenario, model_year, count(*) AS n_rows, count(DISTINCT plant_id) AS approx_plants,
    count(DISTINCT (plant_id, hour_no)) AS approx_plant_hours
FROM plant_results
WHERE plant_id IS NOT NULL AND model_year IS NOT NULL AND hour_no BETWEEN 1 AND 8760
GROUP BY ALL
