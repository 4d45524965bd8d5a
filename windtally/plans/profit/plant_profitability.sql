-- uses: hourly_margins
SELECT
    scenario, model_year, plant_id, plant_name, region_id, region_name,
    regexp_extract(plant_name, '^[^_]*(_[^_]*)?') AS technology,
    CASE
        WHEN contains(plant_name, 'shape_a') THEN 'shape_a'
        WHEN contains(plant_name, 'shape_b') THEN 'shape_b'
        WHEN plant_name IS NOT NULL THEN 'pv'
    END AS shape,
    margin_sum, mean_capacity_mw,
    CASE WHEN mean_capacity_mw > 0
        THEN round_even(margin_sum / (mean_capacity_mw * 1000) * 10, 0) / 10 END AS profit_per_kw
FROM (
    SELECT scenario, model_year, plant_id, coalesce(sum(margin), 0) AS margin_sum,
        avg(capacity_mw) AS mean_capacity_mw
    FROM hourly_margins
    WHERE model_year IS NOT NULL
    GROUP BY ALL
)
JOIN plants USING (plant_id)
LEFT JOIN market_regions USING (region_id)
