-- uses: delivered_model_input
SELECT * EXCLUDE (scheme)
FROM delivered_model_input
WHERE scheme = 'ws' AND scenario IN (SELECT 'WS' || range FROM range(1, 37))
