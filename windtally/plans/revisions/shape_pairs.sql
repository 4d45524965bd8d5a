WITH named AS (
    SELECT plant_id, plant_name, lower(trim(plant_name, e' \t\r')) AS name
    FROM plants
    QUALIFY plant_id = max(plant_id) OVER (PARTITION BY name)
)
SELECT a.plant_id AS a_plant_id, a.plant_name AS a_name, b.plant_id AS b_plant_id,
    b.plant_name AS b_name
FROM named AS a JOIN named AS b ON b.name = a.name[:-2] || 'b'
WHERE ends_with(a.name, '_shape_a')
