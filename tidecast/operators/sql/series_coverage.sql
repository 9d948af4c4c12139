-- Rows, first and last date, span in days and the span gate per series.
SELECT store, item, COUNT(*) AS record_count, MIN(d) AS start_date, MAX(d) AS end_date,
       CAST(MAX(d) - MIN(d) + 1 AS INTEGER) AS days_of_data, MAX(d) - MIN(d) + 1 >= 90 AS sufficient
FROM (SELECT store, item, CAST(timezone('UTC', date) AS DATE) AS d FROM raw_sales_data
      WHERE store IS NOT NULL AND item IS NOT NULL)
GROUP BY 1, 2
