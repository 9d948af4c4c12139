-- Series with at least 90 usable rows, repeated dates counted.
SELECT store, item, COUNT(*) AS record_count
FROM raw_sales_data WHERE store IS NOT NULL AND item IS NOT NULL AND sales IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) >= 90
