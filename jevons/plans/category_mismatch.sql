-- Price rows whose recorded category is none of the product's goods categories.
WITH gc AS (SELECT product_id, list_sort(list(DISTINCT category_id) FILTER (WHERE category_id IS NOT NULL)) AS cats FROM goods GROUP BY product_id)
SELECT p.product_id, p.category_id AS recorded_category_id, coalesce(gc.cats, []) AS goods_categories, count(*) AS n_rows,
       min(p.date) AS first_date, max(p.date) AS last_date
FROM price_records p JOIN gc ON gc.product_id = p.product_id
WHERE p.category_id IS NOT NULL AND NOT list_contains(coalesce(gc.cats, []), p.category_id)
GROUP BY p.product_id, p.category_id, gc.cats ORDER BY 1, 2
