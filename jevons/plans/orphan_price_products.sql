-- Products priced but missing from goods.
SELECT product_id, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date
FROM price_records p WHERE NOT EXISTS (SELECT 1 FROM goods g WHERE g.product_id = p.product_id) GROUP BY product_id ORDER BY 1
