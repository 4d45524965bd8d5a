-- uses: actuals_vs_ensemble
SELECT
    scenario, tech,
    unnest([1, 2, 3, 4, 5, 6, 7]) AS metric_no,
    unnest([
        'actual_sum', 'model_sum', 'sum_diff', 'actual_mean', 'model_mean', 'actual_variance',
        'model_variance'
    ]) AS metric,
    column_no, code, series,
    unnest([
        actual_sum, model_sum, sum_diff, actual_mean, model_mean, actual_variance, model_variance
    ]) AS figure
FROM (
    SELECT
        *, row_number() OVER (PARTITION BY scenario, tech ORDER BY code, series)::INT AS column_no
    FROM actuals_vs_ensemble
)
