SELECT *
FROM (
    SELECT scenario, plant_id, hour_no, vintage, variant_id,
        if(isnan(unavailability), NULL, unavailability) AS unavailability
    FROM model_inputs
    WHERE plant_id IS NOT NULL AND hour_no IS NOT NULL AND vintage IN ('old', 'old_beta', 'new')
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY scenario, plant_id, hour_no
    ORDER BY list_position(['old', 'old_beta', 'new'], vintage) DESC,
        unavailability DESC NULLS LAST, variant_id DESC NULLS LAST
)
