-- uses: plant_model_input
SELECT
    scenario, plant_id, model_year, count(*) AS n_rows,
    sum(capacity_mw * (1 - unavailability)) AS allowed_mwh, sum(dispatch_mw) AS dispatched_mwh,
    sum(greatest(dispatch_mw - capacity_mw * (1 - unavailability), 0)) AS excess_mwh
FROM plant_results
JOIN (
    SELECT scenario, plant_id, hour_no, min(unavailability) AS unavailability
    FROM plant_model_input
    GROUP BY ALL
) USING (scenario, plant_id, hour_no)
WHERE unavailability IS NOT NULL AND model_year IS NOT NULL AND capacity_mw > 0
    AND NOT isnan(capacity_mw) AND NOT isnan(dispatch_mw)
GROUP BY ALL
