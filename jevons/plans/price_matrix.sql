-- Daily prices of three fixed dates side by side, without filling.
WITH daily_all AS (
  SELECT product_id, date, price, n_prices FROM (
    SELECT product_id, date, price,
           count(*) OVER (PARTITION BY product_id, date) AS n_prices,
           row_number() OVER (PARTITION BY product_id, date ORDER BY seq, price) AS rn
    FROM price_records WHERE price IS NOT NULL) x
  WHERE rn = 1)
SELECT product_id,
       max(CASE WHEN date = DATE '2025-05-17' THEN price END) AS d20250517,
       max(CASE WHEN date = DATE '2025-05-18' THEN price END) AS d20250518,
       max(CASE WHEN date = DATE '2025-05-19' THEN price END) AS d20250519
FROM daily_all WHERE date IN (DATE '2025-05-17', DATE '2025-05-18', DATE '2025-05-19') GROUP BY product_id ORDER BY 1
