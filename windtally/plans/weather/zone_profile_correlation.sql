-- uses: zone_unavailability
SELECT
    a.zone_name AS zone_a, a.technology AS technology_a, b.zone_name AS zone_b,
    b.technology AS technology_b, count(*) AS n_points,
    CASE
        WHEN min(a.unavailability) < max(a.unavailability)
            AND min(b.unavailability) < max(b.unavailability)
        THEN corr(a.unavailability, b.unavailability)
    END AS correlation
FROM zone_unavailability AS a JOIN zone_unavailability AS b USING (target_year, scenario, hour_no)
WHERE target_year = 2033 AND a.unavailability IS NOT NULL AND b.unavailability IS NOT NULL
    AND (a.zone_name, a.technology) < (b.zone_name, b.technology)
GROUP BY ALL
HAVING count(*) >= 2
