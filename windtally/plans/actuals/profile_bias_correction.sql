-- uses: actuals_hourly_residuals
WITH points AS (SELECT *, ceil(hour_no / 24) % 5 = 0 AS is_test FROM actuals_hourly_residuals),
fits AS (
    SELECT tech, series, regr_intercept(actual, modelled) AS intercept,
        regr_slope(actual, modelled) AS slope
    FROM points
    WHERE NOT is_test
    GROUP BY ALL
    HAVING count(DISTINCT modelled) > 1
)
SELECT
    tech, series, count(*) FILTER (NOT is_test) AS n_train, count(*) FILTER (is_test) AS n_test,
    intercept, slope,
    sqrt(avg(residual ^ 2) FILTER (is_test)) AS rmse_before,
    sqrt(avg((intercept + slope * modelled - actual) ^ 2) FILTER (is_test)) AS rmse_after
FROM points LEFT JOIN fits USING (tech, series)
GROUP BY ALL
