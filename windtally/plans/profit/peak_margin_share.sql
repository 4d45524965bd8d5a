-- uses: hourly_margins
SELECT *, CASE WHEN margin_sum > 0 THEN peak_margin / margin_sum END AS peak_share
FROM (
    SELECT
        plant_id, count(*) AS n_rows, count(*) FILTER (is_peak) AS n_peak,
        sum(margin) AS margin_sum,
        sum(margin) FILTER (is_peak) AS peak_margin, min(margin) FILTER (is_peak) AS peak_threshold
    FROM (
        SELECT
            plant_id, margin,
            row_number() OVER (PARTITION BY plant_id ORDER BY margin DESC)
                <= ceil(count(*) OVER (PARTITION BY plant_id) / 100) AS is_peak
        FROM hourly_margins
        WHERE margin IS NOT NULL
    )
    GROUP BY ALL
)
