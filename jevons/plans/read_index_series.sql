-- Saved rows with a defined value.
SELECT run_id, day, cpi FROM index_archive WHERE cpi IS NOT NULL ORDER BY 1, 2
