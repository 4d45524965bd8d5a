SELECT *
FROM (
    SELECT
        scenario, variant_id, plant_id, model_year, hour_no, run_id, written_at,
        if(isnan(dispatch_mw), NULL, dispatch_mw) AS dispatch_mw,
        if(isnan(capacity_mw), NULL, capacity_mw) AS capacity_mw,
        if(isnan(var_cost), NULL, var_cost) AS var_cost
    FROM plant_results
    WHERE variant_id IS NOT NULL AND plant_id IS NOT NULL AND model_year IS NOT NULL
        AND hour_no BETWEEN 1 AND 8760
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY scenario, variant_id, plant_id, model_year, hour_no
    ORDER BY run_id DESC NULLS LAST, written_at DESC, dispatch_mw DESC NULLS LAST,
        capacity_mw DESC NULLS LAST, var_cost DESC NULLS LAST
)
