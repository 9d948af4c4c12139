-- Conformed rows dated within the 90 days up to the latest date, both ends included.
WITH c AS (SELECT CAST(timezone('UTC', date) AS DATE) AS date, store, item, sales FROM raw_sales_data)
SELECT * FROM c WHERE date BETWEEN (SELECT MAX(date) FROM c) - 90 AND (SELECT MAX(date) FROM c)
