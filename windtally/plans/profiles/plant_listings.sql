SELECT
    row_no, plant_id, region_name, tech,
    coalesce(nullif(lower(trim(shapetype, e' \t\r')), 'nan'), '') AS shape
FROM plant_map
WHERE plant_id IS NOT NULL
