-- Every saved row, NULL values kept.
SELECT run_id, day, cpi FROM index_archive ORDER BY 1, 2
