-- uses: fleet_members
SELECT
    scenario, model_year, region_name, tech,
    CASE WHEN tech IN ('wind_on', 'wind_off') THEN if(model_year <= 2032, 'a', 'b') END AS shape,
    region_name || '_' || tech AS fleet,
    count(*) AS n_plants,
    round_even(sum((profit_per_kw * 10)::BIGINT) / count(profit_per_kw), 0) / 10 AS profit_per_kw
FROM fleet_members
GROUP BY scenario, model_year, region_name, tech
