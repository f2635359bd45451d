-- Violation count per declared-constraint rule.
SELECT 'category_key_repeated' AS rule, (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM category_tree GROUP BY category_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'category_field_null', (SELECT count(*) FROM category_tree WHERE name IS NULL OR hierarchy IS NULL)
UNION ALL SELECT 'category_parent_missing', (SELECT count(*) FROM category_tree WHERE parent IS NOT NULL AND parent <> -1 AND parent NOT IN (SELECT category_id FROM category_tree WHERE category_id IS NOT NULL))
UNION ALL SELECT 'category_weight_negative', (SELECT count(*) FROM category_tree WHERE weight < 0)
UNION ALL SELECT 'goods_key_repeated', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM goods GROUP BY product_id HAVING count(*) > 1))
UNION ALL SELECT 'price_key_repeated', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM price_records GROUP BY date, product_id HAVING count(*) > 1))
UNION ALL SELECT 'price_field_null', (SELECT count(*) FROM price_records WHERE date IS NULL OR product_id IS NULL OR category_id IS NULL)
UNION ALL SELECT 'price_product_missing', (SELECT count(*) FROM price_records p WHERE NOT EXISTS (SELECT 1 FROM goods g WHERE g.product_id = p.product_id))
UNION ALL SELECT 'price_category_not_leaf', (SELECT count(*) FROM price_records p WHERE p.category_id IS NOT NULL AND p.category_id NOT IN (
    SELECT category_id FROM category_tree WHERE category_id NOT IN (SELECT parent FROM category_tree WHERE parent IS NOT NULL AND parent <> -1)))
UNION ALL SELECT 'price_negative', (SELECT count(*) FROM price_records WHERE price < 0)
UNION ALL SELECT 'name_too_long', (SELECT count(*) FROM price_records WHERE length(name) > 50)
ORDER BY 1
