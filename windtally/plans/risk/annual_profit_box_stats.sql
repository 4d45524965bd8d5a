-- uses: plant_profitability
WITH boxed AS (
    SELECT
        plant_id, profit_per_kw::DECIMAL(18, 3) AS profit,
        (quantile_cont(profit_per_kw, [0.25, 0.5, 0.75]) OVER (PARTITION BY plant_id))
            ::DECIMAL(18, 3)[] AS q,
        profit BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM plant_profitability
    WHERE profit_per_kw IS NOT NULL
)
SELECT
    plant_id, count(*) AS n_values, q[1]::DOUBLE AS q1, q[2]::DOUBLE AS median, q[3]::DOUBLE AS q3,
    least(min(profit) FILTER (inside), q[1])::DOUBLE AS whisker_low,
    greatest(max(profit) FILTER (inside), q[3])::DOUBLE AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM boxed
GROUP BY plant_id, q
