-- Monthly means of the fixed-base index, total and per level-1 category, with changes.
WITH RECURSIVE params AS (SELECT DATE '2025-05-17' AS s, DATE '2028-05-15' AS e),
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
  FROM pairs GROUP BY category_id, date),
walk AS (
  SELECT category_id AS leaf, category_id AS cur, parent, hierarchy, 0 AS steps FROM category_tree WHERE hierarchy = 3
  UNION ALL
  SELECT w.leaf, c.category_id, c.parent, c.hierarchy, w.steps + 1
  FROM walk w JOIN category_tree c ON c.category_id = w.parent
  WHERE w.parent IS NOT NULL AND w.parent <> -1 AND w.steps < 50),
tops AS (SELECT leaf, arg_min(cur, steps) AS top_id FROM walk WHERE hierarchy = 1 GROUP BY leaf),
ids AS (SELECT category_id FROM category_tree WHERE hierarchy = 1 UNION ALL SELECT NULL),
sums AS (
  SELECT i.category_id, c.date, sum(c.gm * l.w) AS s
  FROM ids i JOIN cat c ON true JOIN leaves l ON l.category_id = c.category_id LEFT JOIN tops t ON t.leaf = c.category_id
  WHERE l.w IS NOT NULL AND (i.category_id IS NULL OR i.category_id = t.top_id) GROUP BY i.category_id, c.date),
cpis AS (
  SELECT i.category_id, CAST(date_trunc('month', d.date) AS DATE) AS month, avg(s.s) AS cpi
  FROM ids i JOIN days d ON true LEFT JOIN sums s ON s.category_id IS NOT DISTINCT FROM i.category_id AND s.date = d.date
  GROUP BY 1, 2),
joined AS (
  SELECT c.*, m.cpi AS m1, y.cpi AS m12, t.cpi AS total
  FROM cpis c
  LEFT JOIN cpis m ON m.category_id IS NOT DISTINCT FROM c.category_id AND m.month = c.month - INTERVAL 1 MONTH
  LEFT JOIN cpis y ON y.category_id IS NOT DISTINCT FROM c.category_id AND y.month = c.month - INTERVAL 12 MONTH
  LEFT JOIN cpis t ON t.category_id IS NULL AND t.month = c.month - INTERVAL 1 MONTH)
SELECT category_id, month, cpi, cpi / nullif(m1, 0) AS mom, cpi / nullif(m12, 0) AS yoy,
       round(100 * (cpi - m1) / nullif(total, 0), 6) AS contribution
FROM joined
