-- Leaf count, leaf weight total and whether it is close to 1.
SELECT count(*) AS leaves, CAST(coalesce(sum(weight), 0) AS DECIMAL(18,4)) AS total_weight,
       abs(CAST(coalesce(sum(weight), 0) AS DOUBLE) - 1) <= 0.00101 AS ok
FROM category_tree WHERE hierarchy = 3
