-- Training rows of the eligible series with the smallest store, then item.
WITH u AS (
  SELECT store, item, CAST(timezone('UTC', date) AS DATE) AS ds, sales FROM raw_sales_data
  WHERE store IS NOT NULL AND item IS NOT NULL AND sales IS NOT NULL),
e AS (SELECT store, item FROM u GROUP BY 1, 2 HAVING COUNT(*) >= 90 ORDER BY store, item LIMIT 1)
SELECT u.store, u.item, u.ds, MIN(u.sales) AS y FROM u JOIN e ON e.store = u.store AND e.item = u.item
GROUP BY 1, 2, 3
