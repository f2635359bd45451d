-- Days without any priced row.
WITH params AS (SELECT DATE '2025-05-17' AS s, DATE '2028-05-15' AS e),
days AS (SELECT CAST(d AS DATE) AS date FROM params, generate_series(params.s, params.e, INTERVAL 1 DAY) g(d))
SELECT d.date, d.date < (SELECT e FROM params) AS next_day_masked FROM days d
WHERE NOT EXISTS (SELECT 1 FROM price_records p WHERE p.date = d.date AND p.price IS NOT NULL) ORDER BY 1
