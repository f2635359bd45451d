-- Per product, first and last priced day, frequency, distinct prices and last price.
WITH daily_all AS (
  SELECT product_id, date, price, n_prices FROM (
    SELECT product_id, date, price,
           count(*) OVER (PARTITION BY product_id, date) AS n_prices,
           row_number() OVER (PARTITION BY product_id, date ORDER BY seq, price) AS rn
    FROM price_records WHERE price IS NOT NULL) x
  WHERE rn = 1)
SELECT product_id, min(date) AS first_date, max(date) AS last_date, count(*) AS observed_days,
       count(DISTINCT price) AS distinct_prices, arg_max(price, date) AS last_price
FROM daily_all GROUP BY product_id ORDER BY 1
