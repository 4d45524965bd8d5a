WITH hours AS (
    SELECT vintage = 'new' AS is_new, scenario, plant_id, hour_no,
        max(if(isnan(unavailability), NULL, unavailability)) AS figure
    FROM model_inputs
    WHERE plant_id IS NOT NULL AND hour_no IS NOT NULL AND vintage IN ('old', 'old_beta', 'new')
    GROUP BY ALL
)
SELECT
    scenario, plant_id, hour_no,
    CASE
        WHEN o.is_new IS NULL THEN 'added'
        WHEN n.is_new IS NULL THEN 'removed'
        WHEN o.figure IS DISTINCT FROM n.figure THEN 'changed'
    END AS change_kind,
    o.figure AS old_value, n.figure AS new_value, n.figure - o.figure AS delta
FROM (SELECT * FROM hours WHERE NOT is_new) AS o
FULL JOIN (SELECT * FROM hours WHERE is_new) AS n USING (scenario, plant_id, hour_no)
JOIN (SELECT scenario, plant_id FROM hours GROUP BY ALL HAVING count(DISTINCT is_new) = 2)
    USING (scenario, plant_id)
WHERE change_kind IS NOT NULL
