-- Saved fixed-base runs divided by their value on 2026-01-01.
WITH b AS (SELECT run_id, any_value(cpi) AS base FROM index_archive WHERE method = 'fixed' AND day = DATE '2026-01-01' AND cpi IS NOT NULL AND cpi <> 0 GROUP BY run_id)
SELECT a.run_id, a.day, a.cpi / b.base AS cpi FROM index_archive a JOIN b ON a.run_id = b.run_id WHERE a.method = 'fixed' ORDER BY 1, 2
