-- uses: zone_weights
WITH judged AS (
    SELECT
        region_name, technology, target_year,
        if(count(found) = 0, 'failed', if(mode = 'blend', 'blended', 'aliased')) AS status,
        count(found) AS zones_used,
        coalesce(string_agg(zone_name, ', ' ORDER BY zone_order) FILTER (found IS NULL), '')
            AS missing_zones
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT target_year) FROM capacity_factors)) AS target_year
        FROM zone_weights
    )
    LEFT JOIN (SELECT DISTINCT zone_name, technology, target_year, 1 AS found FROM capacity_factors)
        USING (zone_name, technology, target_year)
    GROUP BY region_name, technology, target_year, mode
)
SELECT *, count(*) OVER (PARTITION BY target_year, status) AS status_count FROM judged
