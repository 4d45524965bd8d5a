WITH RECURSIVE hours AS (
    SELECT scenario, model_year, region_id, hour_no, min(price) AS price
    FROM region_results
    WHERE region_id IS NOT NULL AND model_year IS NOT NULL AND hour_no BETWEEN 1 AND 8760
        AND NOT isnan(price)
    GROUP BY ALL
),
links AS (
    SELECT scenario, model_year, a.region_id AS here, b.region_id AS there
    FROM hours AS a JOIN hours AS b USING (scenario, model_year, hour_no)
    GROUP BY ALL
    HAVING 2 * count(*) FILTER (a.price = b.price) >= count(*)
),
reachable AS (
    SELECT scenario, model_year, here AS region_id, here FROM links
    UNION
    SELECT scenario, model_year, region_id, there
    FROM reachable JOIN links USING (scenario, model_year, here)
)
SELECT scenario, model_year, region_id, min(here) AS group_id, count(DISTINCT here) AS group_size
FROM reachable
GROUP BY ALL
