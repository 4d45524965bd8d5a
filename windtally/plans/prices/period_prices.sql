-- uses: raw_prices
SELECT
    scenario, region_name, model_year, grain, period_start,
    row_number() OVER (
        PARTITION BY scenario, region_name, model_year, grain ORDER BY period_start
    )::INT AS period_no,
    count(price) AS n_prices, avg(price) AS mean_price
FROM (
    SELECT
        *,
        date_trunc(grain, make_timestamp(model_year, 1, 1, 0, 0, 0) + to_hours(hour_no - 1))::DATE
            AS period_start
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM raw_prices)
)
GROUP BY scenario, region_name, model_year, grain, period_start
