WITH hours AS (
    SELECT scenario, model_year, region_id, hour_no, count(*) AS n
    FROM region_results
    WHERE hour_no BETWEEN 1 AND 8760 AND model_year BETWEEN 2023 AND 2050
    GROUP BY ALL
),
counted AS (
    SELECT
        scenario, model_year, region_id, coalesce(sum(n), 0)::BIGINT AS n_rows,
        count(n) AS hours_present, count(*) FILTER (n > 1) AS hours_repeated,
        list_sort(list_concat([0, 8761], list(hour_no) FILTER (n > 0))) AS marks
    FROM (
        SELECT *, unnest((SELECT list(region_id) FROM market_regions)) AS region_id
        FROM (SELECT DISTINCT scenario, model_year FROM hours)
    )
    LEFT JOIN hours USING (scenario, model_year, region_id)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (marks),
    8760 - hours_present AS hours_missing,
    list_max(list_transform(marks[2:], lambda mark, i: mark - marks[i] - 1))::BIGINT AS longest_gap
FROM counted
