WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT doc_id, part, concat(
        CASE WHEN len(words) < 100 THEN 'A' END,
        CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' END,
        CASE WHEN 10 * len(regexp_extract_all(body, '[A-Z]')) > length(body) THEN 'C' END,
        CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
        CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END
    ) AS failed
    FROM texts
), verdicts AS (
    SELECT doc_id, bool_or(quality = 1) AS good, bool_or(toxic = 1) AS bad FROM labels GROUP BY ALL
), outcomes AS (
    SELECT part, failed, good, bad, count(*) AS n
    FROM judged LEFT JOIN verdicts USING (doc_id)
    GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS name
), steps AS (
    SELECT a.name || b.name || c.name || d.name || e.name AS filter_order,
        unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.name, b.name, c.name, d.name, e.name])) = 5
), applied AS (
    SELECT *, filter_order[step] AS name, contains(failed, filter_order[step]) AS fails,
        translate(failed, left(filter_order, step - 1), '') != failed AS gone
    FROM outcomes, steps
), counted AS (
    SELECT part, filter_order, step, name,
        sum(if(NOT fails AND NOT gone, n, 0))::BIGINT AS kept,
        sum(if(fails AND NOT gone, n, 0))::BIGINT AS removed,
        sum(if(fails AND gone, n, 0))::BIGINT AS redundant,
        sum(if(failed = name, n, 0))::BIGINT AS unique_fails,
        sum(if(fails AND NOT gone AND good, n, 0))::BIGINT AS good_lost,
        sum(if(fails AND NOT gone AND bad, n, 0))::BIGINT AS toxic_lost
    FROM applied
    GROUP BY ALL
)
SELECT * EXCLUDE (name), (sum(removed) OVER (PARTITION BY part, name))::BIGINT AS shapley
FROM counted
