-- Per leaf, running product of its daily links from its first priced day.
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
pairs AS (
  SELECT b.category_id, t.date, t.price, y.price AS prev
  FROM panel t JOIN panel y ON t.product_id = y.product_id AND y.date = t.date - 1
  JOIN basket b ON b.product_id = t.product_id
  WHERE y.price > 0),
cat AS (
  SELECT category_id, date,
         CASE WHEN bool_or(price = 0) THEN 0.0 ELSE exp(avg(CASE WHEN price > 0 THEN ln(price / prev) END)) END AS gm,
         count(*) AS n_pairs
  FROM pairs GROUP BY category_id, date),
leaf_first AS (SELECT b.category_id, min(f.f) AS first_day FROM basket b JOIN firsts f ON b.product_id = f.product_id GROUP BY b.category_id),
leaf_days AS (SELECT lf.category_id, d.date, lf.first_day FROM leaf_first lf JOIN days d ON d.date >= lf.first_day),
cchain AS (
  SELECT ld.category_id, ld.date,
         product(CASE WHEN ld.date = ld.first_day THEN 1.0 ELSE coalesce(c.gm, 1.0) END)
           OVER (PARTITION BY ld.category_id ORDER BY ld.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price_index
  FROM leaf_days ld LEFT JOIN cat c ON c.category_id = ld.category_id AND c.date = ld.date)
SELECT category_id, date, price_index FROM cchain ORDER BY category_id, date
