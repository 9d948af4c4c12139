-- Eligible training series with time scaled to [0, 1] and units divided by their largest magnitude.
WITH u AS (
  SELECT store, item, CAST(timezone('UTC', date) AS DATE) AS ds, sales FROM raw_sales_data
  WHERE store IS NOT NULL AND item IS NOT NULL AND sales IS NOT NULL),
e AS (SELECT store, item FROM u GROUP BY 1, 2 HAVING COUNT(*) >= 90),
t AS (SELECT u.store, u.item, u.ds, MIN(u.sales) AS y FROM u JOIN e ON e.store = u.store AND e.item = u.item
      GROUP BY 1, 2, 3),
w AS (SELECT *, MIN(ds) OVER (PARTITION BY store, item) AS lo, MAX(ds) OVER (PARTITION BY store, item) AS hi,
             MAX(abs(y)) OVER (PARTITION BY store, item) AS m FROM t)
SELECT store, item, ds, y,
       CASE WHEN hi = lo THEN 0.0 ELSE (ds - lo) / (hi - lo) END AS t,
       CASE WHEN m = 0 THEN 1.0 ELSE CAST(m AS DOUBLE) END AS y_scale,
       y / CASE WHEN m = 0 THEN 1.0 ELSE CAST(m AS DOUBLE) END AS y_scaled
FROM w
