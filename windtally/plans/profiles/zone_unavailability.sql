WITH parsed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(cell, '[ \t\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r]*')
            THEN try_cast(cell AS DOUBLE) END AS factor,
        CASE
            WHEN technology IN ('LFSolarPV', 'Solar PV farm') THEN 'pv'
            WHEN technology IN ('CSP_noStorage', 'CSP_noStorage_0h_dispatched') THEN 'csp'
            WHEN technology = 'Wind_Onshore' THEN 'wind_on'
            WHEN technology = 'Wind_Offshore' THEN 'wind_off'
            ELSE technology
        END AS tech
    FROM capacity_factors
)
SELECT
    zone_name, technology, target_year, scenario, hour_no, tech,
    concat_ws('_', tech, target_year, zone_name,
        CASE WHEN tech IN ('wind_on', 'wind_off') THEN 'shape_a' END) AS series_name,
    CASE WHEN isfinite(factor) THEN round_even((1 - factor) * 10000, 0) / 10000 END
        AS unavailability
FROM parsed
