-- Span, undefined days, first/last values and extremes of each saved run.
SELECT run_id, min(method) AS method, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
       count(*) FILTER (WHERE cpi IS NULL) AS null_days,
       arg_min(cpi, day) FILTER (WHERE cpi IS NOT NULL) AS first_value,
       arg_max(cpi, day) FILTER (WHERE cpi IS NOT NULL) AS last_value,
       min(cpi) AS min_cpi, arg_min(day, (cpi, day)) FILTER (WHERE cpi IS NOT NULL) AS min_day,
       max(cpi) AS max_cpi, arg_min(day, (-cpi, day)) FILTER (WHERE cpi IS NOT NULL) AS max_day
FROM index_archive GROUP BY run_id ORDER BY 1
