-- Per leaf and day, fixed-base geometric mean and pair count, from a filled panel.
WITH params AS (SELECT DATE '2025-05-17' AS s, DATE '2028-05-15' AS e),
leaves AS (SELECT category_id, weight, CAST(weight AS DOUBLE) AS w FROM category_tree WHERE hierarchy = 3),
basket AS (SELECT g.product_id, g.category_id FROM goods g JOIN leaves l ON g.category_id = l.category_id),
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
  FROM grid g ASOF JOIN daily o ON g.product_id = o.product_id AND g.date >= o.date),
base AS (SELECT d.product_id, d.price AS base FROM daily d, params WHERE d.date = params.s),
pairs AS (
  SELECT b.category_id, p.date, p.price, ba.base
  FROM panel p JOIN base ba ON p.product_id = ba.product_id JOIN basket b ON b.product_id = p.product_id
  WHERE ba.base > 0),
cat AS (
  SELECT category_id, date,
         CASE WHEN bool_or(price = 0) THEN 0.0 ELSE exp(avg(CASE WHEN price > 0 THEN ln(price / base) END)) END AS gm,
         count(*) AS n_pairs
  FROM pairs GROUP BY category_id, date)
SELECT category_id, date, gm AS price_index, n_pairs FROM cat ORDER BY category_id, date
