-- uses: actuals_vs_scenario
SELECT
    scenario, tech,
    unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS metric_no,
    unnest([
        'model_sum', 'actual_sum', 'sum_diff', 'model_variance', 'actual_variance', 'model_hours',
        'actual_hours', 'hours_diff'
    ]) AS metric,
    column_no, code, series,
    unnest([
        model_sum, actual_sum, sum_diff, model_variance, actual_variance, 8760 - model_sum,
        8760 - actual_sum, -sum_diff
    ]) AS figure
FROM (
    SELECT
        *, row_number() OVER (PARTITION BY scenario, tech ORDER BY code, series)::INT AS column_no
    FROM actuals_vs_scenario
)
