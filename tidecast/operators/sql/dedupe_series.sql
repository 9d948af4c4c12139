-- One reading per store, item and UTC day: the smallest sales and the number of readings.
SELECT store, item, CAST(timezone('UTC', date) AS DATE) AS date, MIN(sales) AS sales, COUNT(*) AS readings
FROM raw_sales_data WHERE store IS NOT NULL AND item IS NOT NULL
GROUP BY 1, 2, 3
