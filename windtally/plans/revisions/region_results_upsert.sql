SELECT *
FROM (
    SELECT
        scenario, variant_id, region_id, model_year, hour_no, run_id, written_at,
        if(isnan(price), NULL, price) AS price,
        if(isnan(markup), NULL, markup) AS markup,
        if(isnan(start_cost), NULL, start_cost) AS start_cost
    FROM region_results
    WHERE variant_id IS NOT NULL AND region_id IS NOT NULL AND model_year IS NOT NULL
        AND hour_no BETWEEN 1 AND 8760
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY scenario, variant_id, region_id, model_year, hour_no
    ORDER BY run_id DESC NULLS LAST, written_at DESC, price DESC NULLS LAST, markup DESC NULLS LAST,
        start_cost DESC NULLS LAST
)
