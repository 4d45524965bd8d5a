-- uses: fleet_members
SELECT
    scenario, model_year, grain,
    if(grain IN ('region_tech', 'region'), m.region_name, 'ALL') AS region_name,
    if(grain IN ('region_tech', 'tech'), m.tech, 'ALL') AS tech,
    count(*) AS n_plants, sum(mean_capacity_mw) AS capacity_mw, sum(m.margin_sum) AS margin_sum,
    sum(m.margin_sum) / (sum(mean_capacity_mw) * 1000) AS profit_per_kw
FROM (
    SELECT *, unnest(['region_tech', 'region', 'tech', 'total']) AS grain FROM fleet_members
) AS m
WHERE mean_capacity_mw > 0
GROUP BY ALL
