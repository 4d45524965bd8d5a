-- uses: region_results_upsert, stream_latest_dispatch
SELECT
    *,
    CASE WHEN mean_capacity_mw > 0
        THEN round_even(margin_sum / (mean_capacity_mw * 1000) * 10, 0) / 10 END AS profit_per_kw
FROM (
    SELECT
        scenario, variant_id, model_year, plant_id, count(*) AS n_hours,
        coalesce(sum(((price + markup + start_cost) * low_cut + var_cost) * dispatch_mw), 0)
            AS margin_sum,
        avg(capacity_mw) AS mean_capacity_mw
    FROM stream_latest_dispatch
    JOIN plants USING (plant_id)
    LEFT JOIN region_results_upsert USING (scenario, variant_id, region_id, model_year, hour_no)
    LEFT JOIN (
        SELECT model_year, hour_no, avg(if(isnan(low_cut), NULL, low_cut)) AS low_cut
        FROM low_cut_factors
        GROUP BY ALL
    ) USING (model_year, hour_no)
    WHERE selected AND region_id IS NOT NULL AND model_year BETWEEN 2023 AND 2050
    GROUP BY ALL
)
