-- Category table with every NULL replaced by -1.
SELECT category_id, coalesce(name, '-1') AS name, coalesce(weight, -1) AS weight, coalesce(hierarchy, -1) AS hierarchy,
       coalesce(parent, -1) AS parent FROM category_tree ORDER BY 1
