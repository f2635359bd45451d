-- Product-days with two or more rows.
SELECT product_id, date, count(*) AS n_rows, count(DISTINCT price) AS n_prices, min(price) AS min_price, max(price) AS max_price,
       arg_min(price, (seq, price)) FILTER (WHERE price IS NOT NULL) AS chosen_price
FROM price_records GROUP BY product_id, date HAVING count(*) >= 2 ORDER BY 1, 2
