-- uses: priced_dispatch
SELECT
    * EXCLUDE (final_price, has_price_row),
    CASE WHEN has_price_row THEN 'null_price' ELSE 'no_price_row' END AS reason
FROM priced_dispatch
WHERE final_price IS NULL
