SELECT scenario, region_name, model_year, hour_no, if(isnan(price), NULL, price) AS price
FROM region_results JOIN market_regions USING (region_id)
WHERE hour_no BETWEEN 1 AND 8760 AND model_year BETWEEN 1901 AND 2099
