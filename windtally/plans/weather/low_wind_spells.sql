-- uses: region_unavailability
WITH calm AS (
    SELECT *, hour_no - 1 IS DISTINCT FROM lag(hour_no) OVER series AS starts
    FROM region_unavailability
    WHERE tech IN ('wind_on', 'wind_off') AND unavailability >= 0.9
    WINDOW series AS (PARTITION BY region_name, technology, target_year, scenario ORDER BY hour_no)
)
SELECT
    region_name, technology, target_year, scenario, min(hour_no) AS first_hour,
    max(hour_no) AS last_hour, count(*)::INT AS n_hours, avg(unavailability) AS mean_unavailability
FROM (
    SELECT *, sum(starts::INT) OVER series AS spell_no
    FROM calm
    WINDOW series AS (PARTITION BY region_name, technology, target_year, scenario ORDER BY hour_no)
)
GROUP BY region_name, technology, target_year, scenario, spell_no
HAVING count(*) >= 6
