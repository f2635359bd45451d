-- Per day, products priced for the first time, for the last time, and at all.
WITH params AS (SELECT DATE '2025-05-17' AS s, DATE '2028-05-15' AS e),
daily AS (
  SELECT product_id, date, CAST(price AS DOUBLE) AS price, price AS dprice FROM (
    SELECT product_id, date, price,
           row_number() OVER (PARTITION BY product_id, date ORDER BY seq, price) AS rn
    FROM price_records, params
    WHERE price IS NOT NULL AND date BETWEEN params.s AND params.e) x
  WHERE rn = 1),
days AS (SELECT CAST(d AS DATE) AS date FROM params, generate_series(params.s, params.e, INTERVAL 1 DAY) g(d)),
spans AS (SELECT product_id, min(date) AS f, max(date) AS l FROM daily GROUP BY product_id)
SELECT d.date,
       (SELECT count(*) FROM spans WHERE f = d.date) AS entrants,
       (SELECT count(*) FROM spans WHERE l = d.date) AS exits,
       (SELECT count(*) FROM daily x WHERE x.date = d.date) AS observed
FROM days d ORDER BY 1
