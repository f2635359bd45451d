-- One price per product and day: lowest (seq, price) among rows with a price.
WITH daily_all AS (
  SELECT product_id, date, price, n_prices FROM (
    SELECT product_id, date, price,
           count(*) OVER (PARTITION BY product_id, date) AS n_prices,
           row_number() OVER (PARTITION BY product_id, date ORDER BY seq, price) AS rn
    FROM price_records WHERE price IS NOT NULL) x
  WHERE rn = 1)
SELECT product_id, date, price, n_prices FROM daily_all ORDER BY 1, 2
