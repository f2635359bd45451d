-- Fixed-base sub-index per level-2 category from the leaves below it, normalised within the branch.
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
walk2 AS (
  SELECT category_id AS leaf, category_id AS cur, parent, hierarchy, 0 AS steps, [category_id] AS seen FROM category_tree WHERE hierarchy = 3
  UNION ALL
  SELECT w.leaf, c.category_id, c.parent, c.hierarchy, w.steps + 1, list_append(w.seen, c.category_id)
  FROM walk2 w JOIN category_tree c ON c.category_id = w.parent
  WHERE w.parent IS NOT NULL AND w.parent <> -1 AND NOT list_contains(w.seen, w.parent)),
ends AS (SELECT leaf, max(steps) AS top FROM walk2 GROUP BY leaf),
whole AS (
  SELECT e.leaf FROM ends e JOIN walk2 w ON w.leaf = e.leaf AND w.steps = e.top WHERE w.parent IS NULL OR w.parent = -1),
owner AS (
  SELECT w.leaf, arg_min(w.cur, w.steps) AS owner_id FROM walk2 w JOIN whole h ON h.leaf = w.leaf
  WHERE w.hierarchy = 2 GROUP BY w.leaf),
den AS (SELECT o.owner_id, sum(l.w) AS den FROM owner o JOIN leaves l ON l.category_id = o.leaf GROUP BY o.owner_id),
num AS (SELECT o.owner_id, c.date, sum(c.gm * l.w) AS num, count(*) AS n FROM cat c JOIN owner o ON o.leaf = c.category_id JOIN leaves l ON l.category_id = c.category_id GROUP BY o.owner_id, c.date)
SELECT r.category_id, d.date, CASE WHEN num.n > 0 AND den.den <> 0 THEN coalesce(num.num, 0.0) / den.den END AS price_index
FROM category_tree r JOIN days d ON true LEFT JOIN den ON den.owner_id = r.category_id LEFT JOIN num ON num.owner_id = r.category_id AND num.date = d.date
WHERE r.hierarchy = 2 ORDER BY 1, 2
