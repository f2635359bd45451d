-- Jumps beyond a factor of 3 between consecutive days, with the leaf's mean with and without the product.
WITH params AS (SELECT DATE '2025-05-17' AS s, DATE '2028-05-15' AS e),
leaves AS (SELECT category_id, weight, CAST(weight AS DOUBLE) AS w FROM category_tree WHERE hierarchy = 3),
basket AS (SELECT g.product_id, g.category_id FROM goods g JOIN leaves l ON g.category_id = l.category_id),
daily AS (
  SELECT product_id, date, CAST(price AS DOUBLE) AS price, price AS dprice FROM (
    SELECT product_id, date, price,
           row_number() OVER (PARTITION BY product_id, date ORDER BY seq, price) AS rn
    FROM scraped_prices, params
    WHERE price >= 0 AND date BETWEEN params.s AND params.e) x
  WHERE rn = 1),
days AS (SELECT CAST(d AS DATE) AS date FROM params, generate_series(params.s, params.e, INTERVAL 1 DAY) g(d)),
firsts AS (SELECT product_id, min(date) AS f FROM daily GROUP BY product_id),
grid AS (SELECT f.product_id, d.date FROM firsts f JOIN days d ON d.date >= f.f),
panel AS (
  SELECT g.product_id, g.date, o.price, o.dprice, o.date = g.date AS observed
  FROM grid g ASOF JOIN daily o ON g.product_id = o.product_id AND g.date >= o.date),
pairs AS (
  SELECT b.category_id, t.product_id, t.date, t.price, y.price AS prev, t.dprice, y.dprice AS dprev
  FROM panel t JOIN panel y ON t.product_id = y.product_id AND y.date = t.date - 1
  JOIN basket b ON b.product_id = t.product_id
  WHERE y.price > 0),
jumps AS (SELECT DISTINCT category_id, product_id, date, dprev, dprice FROM pairs WHERE dprice > 3 * dprev OR 3 * dprice < dprev),
means AS (
  SELECT j.category_id, j.product_id, j.date, j.dprev, j.dprice,
         CASE WHEN bool_or(p.price = 0) THEN 0.0 ELSE exp(avg(CASE WHEN p.price > 0 THEN ln(p.price / p.prev) END)) END AS price_index,
         CASE WHEN bool_or(p.price = 0 AND p.product_id <> j.product_id) THEN 0.0
              ELSE exp(avg(CASE WHEN p.price > 0 AND p.product_id <> j.product_id THEN ln(p.price / p.prev) END)) END AS index_without
  FROM jumps j JOIN pairs p ON p.category_id = j.category_id AND p.date = j.date GROUP BY ALL)
SELECT category_id, product_id, date, dprev AS prev_price, dprice AS price, price_index, index_without FROM means
