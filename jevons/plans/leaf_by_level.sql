-- Categories at level 3 with their weight.
SELECT category_id, weight FROM category_tree WHERE hierarchy = 3 ORDER BY 1
