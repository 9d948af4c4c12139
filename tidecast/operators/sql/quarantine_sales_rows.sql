-- Rows a model cannot use, with the first reason that applies.
SELECT CAST(timezone('UTC', date) AS DATE) AS date, store, item, sales,
       CASE WHEN store IS NULL THEN 'null store' WHEN item IS NULL THEN 'null item' ELSE 'null sales' END AS reason
FROM raw_sales_data WHERE store IS NULL OR item IS NULL OR sales IS NULL
