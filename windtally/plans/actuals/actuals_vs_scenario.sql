-- uses: measured_moments
SELECT
    scenario, tech, series, code, zone_name,
    model_sum, actual_sum, model_sum - actual_sum AS sum_diff,
    model_mean, actual_mean, model_mean - actual_mean AS mean_diff,
    model_variance, actual_variance, model_variance - actual_variance AS variance_diff
FROM measured_moments
JOIN (
    SELECT
        scenario, zone_name, technology, coalesce(sum(unavailability), 0) AS model_sum,
        avg(unavailability) AS model_mean, var_samp(unavailability) AS model_variance
    FROM zone_unavailability
    WHERE target_year = 2025
    GROUP BY ALL
) USING (scenario, zone_name, technology)
