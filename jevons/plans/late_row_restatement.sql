-- Days whose day-over-day value differs between timely rows only and all rows.
WITH params AS (SELECT DATE '2025-05-17' AS s, DATE '2028-05-15' AS e),
leaves AS (SELECT category_id, weight, CAST(weight AS DOUBLE) AS w FROM category_tree WHERE hierarchy = 3),
basket AS (SELECT g.product_id, g.category_id FROM goods g JOIN leaves l ON g.category_id = l.category_id),
days AS (SELECT CAST(d AS DATE) AS date FROM params, generate_series(params.s, params.e, INTERVAL 1 DAY) g(d)),
price_records_timely AS (SELECT * FROM price_records WHERE epoch(loaded_at) < epoch(CAST(date AS TIMESTAMP)) + 2 * 86400),
daily_t AS (
  SELECT product_id, date, CAST(price AS DOUBLE) AS price, price AS dprice FROM (
    SELECT product_id, date, price,
           row_number() OVER (PARTITION BY product_id, date ORDER BY seq, price) AS rn
    FROM price_records_timely, params
    WHERE price IS NOT NULL AND date BETWEEN params.s AND params.e) x
  WHERE rn = 1),
firsts_t AS (SELECT product_id, min(date) AS f FROM daily_t GROUP BY product_id),
grid_t AS (SELECT f.product_id, d.date FROM firsts_t f JOIN days d ON d.date >= f.f),
panel_t AS (
  SELECT g.product_id, g.date, o.price, o.dprice, o.date = g.date AS observed
  FROM grid_t g ASOF JOIN daily_t o ON g.product_id = o.product_id AND g.date >= o.date),
pairs_t AS (
  SELECT b.category_id, t.date, t.price, y.price AS prev
  FROM panel_t t JOIN panel_t y ON t.product_id = y.product_id AND y.date = t.date - 1
  JOIN basket b ON b.product_id = t.product_id
  WHERE y.price > 0),
cat_t AS (
  SELECT category_id, date,
         CASE WHEN bool_or(price = 0) THEN 0.0 ELSE exp(avg(CASE WHEN price > 0 THEN ln(price / prev) END)) END AS gm,
         count(*) AS n_pairs
  FROM pairs_t GROUP BY category_id, date),
tot_t AS (SELECT c.date, sum(c.gm * l.w) AS total, count(*) AS n FROM cat_t c JOIN leaves l ON c.category_id = l.category_id GROUP BY c.date),
seen_t AS (SELECT DISTINCT date FROM daily_t),
flags_t AS (
  SELECT d.date, s.date IS NULL AS empty,
         coalesce(lag(s.date IS NULL) OVER (ORDER BY d.date), false) AS after_empty
  FROM days d LEFT JOIN seen_t s ON d.date = s.date),
link_t AS (
  SELECT d.date,
         CASE WHEN f.empty OR f.after_empty OR d.date = (SELECT s FROM params) THEN NULL
              WHEN t.n > 0 THEN round_even(coalesce(t.total, 0.0) * 10000, 0) / 10000 END AS cpi
  FROM days d JOIN flags_t f ON d.date = f.date LEFT JOIN tot_t t ON d.date = t.date),
daily_f AS (
  SELECT product_id, date, CAST(price AS DOUBLE) AS price, price AS dprice FROM (
    SELECT product_id, date, price,
           row_number() OVER (PARTITION BY product_id, date ORDER BY seq, price) AS rn
    FROM price_records, params
    WHERE price IS NOT NULL AND date BETWEEN params.s AND params.e) x
  WHERE rn = 1),
firsts_f AS (SELECT product_id, min(date) AS f FROM daily_f GROUP BY product_id),
grid_f AS (SELECT f.product_id, d.date FROM firsts_f f JOIN days d ON d.date >= f.f),
panel_f AS (
  SELECT g.product_id, g.date, o.price, o.dprice, o.date = g.date AS observed
  FROM grid_f g ASOF JOIN daily_f o ON g.product_id = o.product_id AND g.date >= o.date),
pairs_f AS (
  SELECT b.category_id, t.date, t.price, y.price AS prev
  FROM panel_f t JOIN panel_f y ON t.product_id = y.product_id AND y.date = t.date - 1
  JOIN basket b ON b.product_id = t.product_id
  WHERE y.price > 0),
cat_f AS (
  SELECT category_id, date,
         CASE WHEN bool_or(price = 0) THEN 0.0 ELSE exp(avg(CASE WHEN price > 0 THEN ln(price / prev) END)) END AS gm,
         count(*) AS n_pairs
  FROM pairs_f GROUP BY category_id, date),
tot_f AS (SELECT c.date, sum(c.gm * l.w) AS total, count(*) AS n FROM cat_f c JOIN leaves l ON c.category_id = l.category_id GROUP BY c.date),
seen_f AS (SELECT DISTINCT date FROM daily_f),
flags_f AS (
  SELECT d.date, s.date IS NULL AS empty,
         coalesce(lag(s.date IS NULL) OVER (ORDER BY d.date), false) AS after_empty
  FROM days d LEFT JOIN seen_f s ON d.date = s.date),
link_f AS (
  SELECT d.date,
         CASE WHEN f.empty OR f.after_empty OR d.date = (SELECT s FROM params) THEN NULL
              WHEN t.n > 0 THEN round_even(coalesce(t.total, 0.0) * 10000, 0) / 10000 END AS cpi
  FROM days d JOIN flags_f f ON d.date = f.date LEFT JOIN tot_f t ON d.date = t.date)
SELECT t.date, t.cpi AS cpi_timely, f.cpi AS cpi_final, f.cpi - t.cpi AS changed_by
FROM link_t t JOIN link_f f ON t.date = f.date WHERE t.cpi IS DISTINCT FROM f.cpi ORDER BY 1
