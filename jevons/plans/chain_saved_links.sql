-- Cumulative product of each saved day-over-day run over its defined days.
SELECT run_id, day, product(cpi) OVER (PARTITION BY run_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cpi
FROM index_archive WHERE method = 'link' AND cpi IS NOT NULL ORDER BY 1, 2
