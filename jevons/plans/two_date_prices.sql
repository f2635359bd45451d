-- Highest price per product on each of the two dates.
WITH tp AS (
  SELECT product_id,
         max(CASE WHEN date = DATE '2025-05-17' THEN price END) AS base_price,
         max(CASE WHEN date = DATE '2028-05-15' THEN price END) AS report_price
  FROM price_records WHERE date IN (DATE '2025-05-17', DATE '2028-05-15') GROUP BY product_id)
SELECT product_id, base_price, report_price FROM tp ORDER BY product_id
