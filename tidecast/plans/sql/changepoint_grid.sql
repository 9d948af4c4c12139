-- Candidate trend breaks of every eligible series: up to 25 rows in the first 80% of its history.
WITH u AS (
  SELECT store, item, CAST(timezone('UTC', date) AS DATE) AS ds, sales FROM raw_sales_data
  WHERE store IS NOT NULL AND item IS NOT NULL AND sales IS NOT NULL),
e AS (SELECT store, item FROM u GROUP BY 1, 2 HAVING COUNT(*) >= 90),
t AS (SELECT DISTINCT u.store, u.item, u.ds FROM u JOIN e ON e.store = u.store AND e.item = u.item),
r AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY store, item ORDER BY ds) - 1 AS INTEGER) AS row_index,
         COUNT(*) OVER (PARTITION BY store, item) AS n,
         MIN(ds) OVER (PARTITION BY store, item) AS lo, MAX(ds) OVER (PARTITION BY store, item) AS hi
  FROM t),
s AS (SELECT DISTINCT store, item, CAST(floor(0.8 * n) AS INTEGER) AS h,
             LEAST(25, CAST(floor(0.8 * n) AS INTEGER) - 1) AS s FROM r),
g AS (SELECT store, item, h, s, CAST(j AS INTEGER) AS j FROM s, LATERAL range(1, s + 1) q(j) WHERE s >= 1),
p AS (SELECT store, item, j, CAST(round_even(CAST(j * (h - 1) AS DOUBLE) / s, 0) AS INTEGER) AS row_index FROM g)
SELECT p.store, p.item, p.j, p.row_index, r.ds, (r.ds - r.lo) / (r.hi - r.lo) AS t
FROM p JOIN r ON r.store = p.store AND r.item = p.item AND r.row_index = p.row_index
