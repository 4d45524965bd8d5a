-- uses: model_input_diff
SELECT scenario, plant_id, old_rows > 0 AS in_old, new_rows > 0 AS in_new, plant_name
FROM model_input_diff
