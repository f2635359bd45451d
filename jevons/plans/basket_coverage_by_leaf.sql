-- Per leaf, basket rows and those with a positive daily price on the start day.
WITH params AS (SELECT DATE '2025-05-17' AS s, DATE '2028-05-15' AS e),
leaves AS (SELECT category_id, weight, CAST(weight AS DOUBLE) AS w FROM category_tree WHERE hierarchy = 3),
basket AS (SELECT g.product_id, g.category_id FROM goods g JOIN leaves l ON g.category_id = l.category_id),
daily AS (
  SELECT product_id, date, CAST(price AS DOUBLE) AS price, price AS dprice FROM (
    SELECT product_id, date, price,
           row_number() OVER (PARTITION BY product_id, date ORDER BY seq, price) AS rn
    FROM price_records, params
    WHERE price IS NOT NULL AND date BETWEEN params.s AND params.e) x
  WHERE rn = 1)
SELECT l.category_id, l.weight, count(b.product_id) AS members,
       count(b.product_id) FILTER (WHERE d.price > 0) AS with_base
FROM leaves l LEFT JOIN basket b ON b.category_id = l.category_id
LEFT JOIN daily d ON d.product_id = b.product_id AND d.date = (SELECT s FROM params)
GROUP BY l.category_id, l.weight ORDER BY 1
