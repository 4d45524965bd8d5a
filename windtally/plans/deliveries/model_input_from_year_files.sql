-- uses: delivered_model_input
SELECT * EXCLUDE (scheme)
FROM delivered_model_input
WHERE scheme = 'year' AND scenario IN (SELECT range::VARCHAR FROM range(1982, 2020))
