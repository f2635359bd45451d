-- Per leaf and day, re-observed basket prices and how many changed.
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
lagged AS (SELECT product_id, date, price, lag(price) OVER (PARTITION BY product_id ORDER BY date) AS prev FROM daily)
SELECT b.category_id, l.date, count(*) AS compared, count(*) FILTER (WHERE l.price <> l.prev) AS changed,
       (count(*) FILTER (WHERE l.price <> l.prev)) / count(*) AS change_share
FROM lagged l JOIN basket b ON b.product_id = l.product_id WHERE l.prev IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
