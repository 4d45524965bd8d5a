-- uses: zone_unavailability
SELECT
    zone_name, technology, target_year, hour_no,
    count(unavailability) AS n_scenarios, avg(unavailability) AS mean_unavailability
FROM zone_unavailability
GROUP BY ALL
