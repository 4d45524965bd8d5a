-- uses: yearly_prices
SELECT *
FROM (SELECT scenario, region_name, 'y' || model_year AS year_label, mean_price FROM yearly_prices)
PIVOT (
    max(mean_price) FOR year_label IN (
        'y2023', 'y2024', 'y2025', 'y2026', 'y2027', 'y2028', 'y2029', 'y2030', 'y2031', 'y2032',
        'y2033', 'y2034', 'y2035', 'y2036', 'y2037', 'y2038', 'y2039', 'y2040', 'y2041', 'y2042',
        'y2043', 'y2044', 'y2045', 'y2046', 'y2047', 'y2048', 'y2049', 'y2050'
    )
)
