SELECT
    scenario, to_timestamp(floor(epoch(written_at) / 3600) * 3600) AS window_start,
    count(*) AS n_rows,
    count(*) FILTER (
        plant_id IS NULL OR model_year IS NULL OR hour_no IS NULL OR hour_no NOT BETWEEN 1 AND 8760
    ) AS n_bad,
    max(run_id) AS max_run_id, max(model_year) AS max_model_year
FROM plant_results
GROUP BY ALL
