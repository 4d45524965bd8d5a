SELECT
    plant_id,
    lower(price_zone) || '_2033_' || lower(price_zone)
        || if(lower(trim(shapetype, e' \t\r')) IN ('shape_a', 'a'), '_shape_a', '')
        AS registry_name,
    count(*) OVER (PARTITION BY plant_id) AS times_listed,
    (SELECT count(DISTINCT plant_id) FROM plant_map) AS distinct_plants
FROM plant_map
WHERE plant_id IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY plant_id)
