-- Per childless leaf, two-date geometric mean and pair count.
WITH sleaves AS (
  SELECT category_id, hierarchy, weight FROM category_tree
  WHERE category_id NOT IN (SELECT parent FROM category_tree WHERE parent IS NOT NULL AND parent <> -1)),
tp AS (
  SELECT product_id,
         max(CASE WHEN date = DATE '2025-05-17' THEN price END) AS base_price,
         max(CASE WHEN date = DATE '2028-05-15' THEN price END) AS report_price
  FROM price_records WHERE date IN (DATE '2025-05-17', DATE '2028-05-15') GROUP BY product_id),
tbasket AS (SELECT g.product_id, g.category_id FROM goods g JOIN sleaves l ON g.category_id = l.category_id),
tcat AS (
  SELECT b.category_id,
         CASE WHEN bool_or(tp.report_price = 0) THEN 0.0
              ELSE exp(avg(CASE WHEN tp.report_price > 0 THEN ln(CAST(tp.report_price AS DOUBLE) / CAST(tp.base_price AS DOUBLE)) END)) END AS price_index,
         count(*) AS n_pairs
  FROM tp JOIN tbasket b ON tp.product_id = b.product_id
  WHERE tp.base_price > 0 AND tp.report_price IS NOT NULL GROUP BY b.category_id)
SELECT c.category_id, c.price_index, c.n_pairs, l.weight FROM tcat c JOIN sleaves l ON c.category_id = l.category_id ORDER BY 1
