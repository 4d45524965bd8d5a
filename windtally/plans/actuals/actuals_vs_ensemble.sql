-- uses: measured_moments, ensemble_mean_profiles
SELECT
    scenario, tech, series, code, zone_name, model_sum, actual_sum,
    model_sum - actual_sum AS sum_diff, model_mean, actual_mean, model_variance, actual_variance
FROM measured_moments
JOIN (
    SELECT
        zone_name, technology, coalesce(sum(mean_unavailability), 0) AS model_sum,
        avg(mean_unavailability) AS model_mean, var_samp(mean_unavailability) AS model_variance
    FROM ensemble_mean_profiles
    WHERE target_year = 2025
    GROUP BY ALL
) USING (zone_name, technology)
