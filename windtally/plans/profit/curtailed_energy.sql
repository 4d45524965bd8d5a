SELECT
    scenario, model_year, plant_id, sum(available_mw) AS available_mwh, sum(unused) AS unused_mwh,
    coalesce(sum(unused) FILTER (surplus), 0) AS unused_surplus_mwh,
    CASE WHEN sum(available_mw) > 0 THEN sum(unused) / sum(available_mw) END AS unused_share
FROM (
    SELECT *, greatest(available_mw - dispatch_mw, 0) AS unused
    FROM plant_results JOIN plants USING (plant_id)
    WHERE model_year IS NOT NULL AND hour_no BETWEEN 1 AND 8760
        AND NOT isnan(available_mw) AND NOT isnan(dispatch_mw)
)
LEFT JOIN (
    SELECT scenario, region_id, model_year, hour_no, bool_or(price <= 0) AS surplus
    FROM region_results
    GROUP BY ALL
) USING (scenario, region_id, model_year, hour_no)
GROUP BY ALL
