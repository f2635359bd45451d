-- Filled daily panel from each product's first daily price in range through the end.
WITH params AS (SELECT DATE '2025-05-17' AS s, DATE '2028-05-15' AS e),
daily AS (
  SELECT product_id, date, CAST(price AS DOUBLE) AS price, price AS dprice FROM (
    SELECT product_id, date, price,
           row_number() OVER (PARTITION BY product_id, date ORDER BY seq, price) AS rn
    FROM price_records, params
    WHERE price IS NOT NULL AND date BETWEEN params.s AND params.e) x
  WHERE rn = 1),
days AS (SELECT CAST(d AS DATE) AS date FROM params, generate_series(params.s, params.e, INTERVAL 1 DAY) g(d)),
firsts AS (SELECT product_id, min(date) AS f FROM daily GROUP BY product_id),
grid AS (SELECT f.product_id, d.date FROM firsts f JOIN days d ON d.date >= f.f),
panel AS (
  SELECT g.product_id, g.date, o.price, o.dprice, o.date = g.date AS observed
  FROM grid g ASOF JOIN daily o ON g.product_id = o.product_id AND g.date >= o.date)
SELECT product_id, date, dprice AS price, observed FROM panel ORDER BY 1, 2
