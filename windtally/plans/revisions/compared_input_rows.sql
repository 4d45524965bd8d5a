SELECT DISTINCT
    vintage = 'new' AS is_new, scenario, plant_id,
    {
        'variant_id': variant_id, 'hour_no': hour_no,
        'unavailability': if(isnan(unavailability), NULL, unavailability), 'rid': nullif(rid, '')
    } AS content
FROM model_inputs
WHERE plant_id IS NOT NULL AND vintage IN ('old', 'old_beta', 'new')
