-- Goods rows in level-3 leaves with the leaf weight.
SELECT g.product_id, g.category_id, c.weight FROM goods g JOIN category_tree c ON g.category_id = c.category_id AND c.hierarchy = 3 ORDER BY 1, 2
