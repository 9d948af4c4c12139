-- Usable series densified to every day between their first and last date.
WITH d AS (
  SELECT store, item, CAST(timezone('UTC', date) AS DATE) AS date, MIN(sales) AS sales FROM raw_sales_data
  WHERE store IS NOT NULL AND item IS NOT NULL AND sales IS NOT NULL GROUP BY 1, 2, 3),
b AS (SELECT store, item, MIN(date) AS lo, MAX(date) AS hi FROM d GROUP BY 1, 2),
c AS (SELECT store, item, CAST(g AS DATE) AS date
      FROM b, LATERAL generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) t(g))
SELECT c.store, c.item, c.date, COALESCE(d.sales, 0) AS sales, d.date IS NULL AS filled
FROM c LEFT JOIN d ON d.store = c.store AND d.item = c.item AND d.date = c.date
