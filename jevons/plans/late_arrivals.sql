-- Late-loaded rows per observation day (UTC).
SELECT date, count(*) AS rows,
       count(*) FILTER (WHERE epoch(loaded_at) >= epoch(CAST(date AS TIMESTAMP)) + 2 * 86400) AS late_rows,
       CAST(max(CAST(floor(epoch(loaded_at) / 86400) AS BIGINT) - CAST(epoch(CAST(date AS TIMESTAMP)) / 86400 AS BIGINT)) AS INTEGER) AS max_delay_days
FROM price_records GROUP BY date ORDER BY 1
