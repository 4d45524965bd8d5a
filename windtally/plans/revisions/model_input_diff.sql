-- uses: compared_input_rows
SELECT
    scenario, plant_id, coalesce(plant_name, 'KWID_' || plant_id || '_unbekannt') AS plant_name,
    CASE
        WHEN new_set IS NULL THEN 'Only in OLD'
        WHEN old_set IS NULL THEN 'Only in NEW'
        WHEN old_set IS NOT DISTINCT FROM new_set THEN 'Match'
        ELSE 'Different'
    END AS category,
    coalesce(len(old_set), 0) AS old_rows, coalesce(len(new_set), 0) AS new_rows
FROM (
    SELECT
        scenario, plant_id, list(content ORDER BY content) FILTER (NOT is_new) AS old_set,
        list(content ORDER BY content) FILTER (is_new) AS new_set
    FROM compared_input_rows
    GROUP BY ALL
)
LEFT JOIN plants USING (plant_id)
