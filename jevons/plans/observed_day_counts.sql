-- Rows, priced rows and distinct priced products per observation day.
SELECT date, count(*) AS rows, count(price) AS priced_rows, count(DISTINCT CASE WHEN price IS NOT NULL THEN product_id END) AS products
FROM price_records GROUP BY date ORDER BY 1
