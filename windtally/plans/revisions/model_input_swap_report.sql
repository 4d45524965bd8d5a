-- uses: model_input_diff, shape_pairs
WITH partners AS (
    SELECT a_plant_id AS plant_id, b_plant_id AS partner FROM shape_pairs
    UNION ALL
    SELECT b_plant_id, a_plant_id FROM shape_pairs
),
exchanged AS (
    SELECT
        scenario, if(is_new, r.plant_id, coalesce(partner, r.plant_id)) AS plant_id,
        list(content ORDER BY content) FILTER (NOT is_new) AS old_set,
        list(content ORDER BY content) FILTER (is_new) AS new_set
    FROM compared_input_rows AS r LEFT JOIN partners USING (plant_id)
    GROUP BY ALL
),
report AS (
    SELECT
        ids.scenario, ids.plant_id AS plant_id_before, coalesce(category, '-') AS category_before,
        coalesce(partner, ids.plant_id) AS plant_id_after,
        CASE
            WHEN e.plant_id IS NULL THEN '-'
            WHEN new_set IS NULL THEN 'Only in OLD'
            WHEN old_set IS NULL THEN 'Only in NEW'
            WHEN old_set IS NOT DISTINCT FROM new_set THEN 'Match'
            ELSE 'Different'
        END AS category_after
    FROM (
        SELECT scenario, plant_id FROM model_input_diff
        UNION
        SELECT scenario, plant_id FROM exchanged
    ) AS ids
    LEFT JOIN model_input_diff USING (scenario, plant_id)
    LEFT JOIN partners USING (plant_id)
    LEFT JOIN exchanged AS e
        ON e.scenario = ids.scenario AND e.plant_id = coalesce(partner, ids.plant_id)
)
SELECT
    scenario,
    row_number() OVER (
        PARTITION BY scenario
        ORDER BY
            list_position(
                ['Match', 'Different', 'Only in OLD', 'Only in NEW', '-'], category_before
            ),
            plant_id_before
    )::INT AS position,
    plant_id_before,
    coalesce(b.plant_name, 'KWID_' || plant_id_before || '_unbekannt') AS name_before,
    category_before,
    plant_id_after,
    coalesce(a.plant_name, 'KWID_' || plant_id_after || '_unbekannt') AS name_after,
    category_after
FROM report
LEFT JOIN plants AS b ON b.plant_id = plant_id_before
LEFT JOIN plants AS a ON a.plant_id = plant_id_after
