-- One leaf category per product: by goods rows, then by price rows, then the lowest id.
WITH leaves AS (SELECT category_id FROM category_tree WHERE hierarchy = 3),
rows AS (
  SELECT product_id, category_id, 1 AS g, 0 AS p FROM goods UNION ALL SELECT product_id, category_id, 0, 1 FROM price_records),
votes AS (
  SELECT product_id, category_id, sum(g) AS g, sum(p) AS p FROM rows WHERE category_id IN (SELECT category_id FROM leaves) GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY g DESC, p DESC, category_id) AS place FROM votes)
SELECT r.product_id, b.category_id, CASE WHEN b.g > 0 THEN 'goods' WHEN b.p > 0 THEN 'prices' ELSE 'none' END AS source
FROM (SELECT DISTINCT product_id FROM rows) r LEFT JOIN best b ON b.product_id = r.product_id AND b.place = 1
