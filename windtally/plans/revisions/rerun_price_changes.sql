WITH runs AS (
    SELECT scenario, variant_id, region_id, model_year, hour_no, run_id, max(price) AS price
    FROM region_results
    WHERE variant_id IS NOT NULL AND region_id IS NOT NULL AND run_id IS NOT NULL
        AND model_year IS NOT NULL AND hour_no BETWEEN 1 AND 8760 AND NOT isnan(price)
    GROUP BY ALL
),
shifts AS (
    SELECT scenario, variant_id, region_id, model_year, hour_no,
        abs(arg_max(price, run_id) - arg_min(price, run_id)) AS shift
    FROM runs
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT
    scenario, variant_id, region_id, model_year, count(*) AS hours_rerun,
    count(*) FILTER (shift <> 0) AS hours_changed, avg(shift) AS mean_abs_shift,
    max(shift) AS max_abs_shift
FROM shifts
GROUP BY ALL
