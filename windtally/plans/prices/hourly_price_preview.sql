-- uses: hourly_prices
SELECT *
FROM hourly_prices
ORDER BY
    variant_id NULLS LAST, model_year, region_id NULLS LAST, hour_no, scenario, run_id NULLS LAST,
    price NULLS LAST, markup NULLS LAST, start_cost NULLS LAST, low_cut NULLS LAST
LIMIT 100
