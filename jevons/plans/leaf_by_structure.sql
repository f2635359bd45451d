-- Categories that are nobody's parent.
WITH sleaves AS (
  SELECT category_id, hierarchy, weight FROM category_tree
  WHERE category_id NOT IN (SELECT parent FROM category_tree WHERE parent IS NOT NULL AND parent <> -1))
SELECT category_id, hierarchy, weight FROM sleaves ORDER BY 1
