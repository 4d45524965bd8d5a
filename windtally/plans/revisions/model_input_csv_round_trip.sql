SELECT
    vintage, scenario, variant_id, plant_id, hour_no,
    if(isnan(unavailability), NULL, unavailability) AS unavailability, nullif(rid, '') AS rid
FROM model_inputs
