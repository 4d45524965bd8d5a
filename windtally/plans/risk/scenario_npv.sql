-- uses: plant_profitability
WITH lifetimes AS (
    SELECT *, unnest(range(start_year, start_year + 21)) AS calendar_year
    FROM (
        SELECT DISTINCT scenario, plant_id, unnest([2025, 2030]) AS start_year
        FROM plant_profitability
    )
)
SELECT
    l.scenario, l.plant_id, start_year, count(profit_per_kw)::INT AS years_covered,
    coalesce(sum(profit_per_kw / pow(1.08, calendar_year - start_year)), 0) AS npv
FROM lifetimes AS l
ASOF LEFT JOIN (SELECT * FROM plant_profitability WHERE profit_per_kw IS NOT NULL) AS p
    ON l.scenario = p.scenario AND l.plant_id = p.plant_id AND calendar_year >= model_year
GROUP BY ALL
