-- Weight total per level of the tree.
SELECT hierarchy, count(*) AS categories, count(*) FILTER (WHERE weight IS NULL) AS null_weights,
       CAST(coalesce(sum(weight), 0) AS DECIMAL(18,4)) AS total_weight,
       abs(coalesce(sum(weight), 0) - 1) <= 0.001 AS ok
FROM category_tree GROUP BY hierarchy ORDER BY 1
