-- uses: priced_dispatch
SELECT * EXCLUDE (has_price_row), (final_price + var_cost) * dispatch_mw AS margin
FROM priced_dispatch
