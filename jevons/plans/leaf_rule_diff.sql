-- Categories that are a leaf under exactly one rule.
SELECT category_id, hierarchy, hierarchy = 3 AS by_level,
       category_id NOT IN (SELECT parent FROM category_tree WHERE parent IS NOT NULL AND parent <> -1) AS by_structure
FROM category_tree
WHERE (hierarchy = 3) <> (category_id NOT IN (SELECT parent FROM category_tree WHERE parent IS NOT NULL AND parent <> -1))
ORDER BY 1
