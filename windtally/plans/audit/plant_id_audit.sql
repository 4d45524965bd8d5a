SELECT
    plant_id, bool_or(origin = 'plants') AS in_plants, count(*) FILTER (origin = 'map') AS map_rows,
    count(*) FILTER (origin = 'input') AS input_rows,
    count(*) FILTER (origin = 'results') AS result_rows,
    count(DISTINCT scenario) AS result_scenarios
FROM (
    SELECT plant_id, 'results' AS origin, scenario FROM plant_results
    UNION ALL SELECT plant_id, 'plants', NULL FROM plants
    UNION ALL SELECT plant_id, 'map', NULL FROM plant_map
    UNION ALL SELECT plant_id, 'input', NULL FROM model_inputs
)
WHERE plant_id IS NOT NULL
GROUP BY ALL
