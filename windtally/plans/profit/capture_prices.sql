-- uses: hourly_margins
SELECT
    scenario, model_year, plant_id, energy_mwh,
    CASE WHEN energy_mwh > 0 THEN revenue / energy_mwh END AS capture_price,
    base_price,
    CASE WHEN base_price > 0 THEN capture_price / base_price END AS value_factor
FROM (
    SELECT scenario, model_year, plant_id, region_id, sum(dispatch_mw) AS energy_mwh,
        sum(final_price * dispatch_mw) AS revenue
    FROM hourly_margins
    WHERE final_price IS NOT NULL AND dispatch_mw IS NOT NULL
    GROUP BY ALL
)
JOIN (
    SELECT scenario, model_year, region_id, avg(final_price) AS base_price
    FROM hourly_prices
    GROUP BY ALL
) USING (scenario, model_year, region_id)
