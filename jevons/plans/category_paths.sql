-- Ancestry of every category by walking parent links.
WITH RECURSIVE walk AS (
  SELECT category_id AS start_id, category_id AS cur, parent, [category_id] AS path, 0 AS status
  FROM category_tree
  UNION ALL
  SELECT w.start_id, c.category_id, c.parent,
         CASE WHEN c.category_id IS NULL OR list_contains(w.path, w.parent) THEN w.path ELSE list_prepend(w.parent, w.path) END,
         CASE WHEN c.category_id IS NULL OR list_contains(w.path, w.parent) THEN 2 ELSE 0 END
  FROM walk w LEFT JOIN category_tree c ON c.category_id = w.parent
  WHERE w.status = 0 AND w.parent IS NOT NULL AND w.parent <> -1),
final AS (
  SELECT start_id, arg_max(path, len(path)) AS path, max(status) = 2 AS broken FROM walk GROUP BY start_id)
SELECT f.start_id AS category_id, CASE WHEN NOT f.broken THEN f.path[1] END AS root_id,
       CAST(len(f.path) AS INTEGER) AS depth, f.path, f.broken,
       (NOT f.broken AND len(f.path) = t.hierarchy) AS level_ok
FROM final f JOIN category_tree t ON t.category_id = f.start_id ORDER BY 1
