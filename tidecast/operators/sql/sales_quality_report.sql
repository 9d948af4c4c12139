-- One-row profile of the conformed sales panel.
WITH c AS (SELECT CAST(timezone('UTC', date) AS DATE) AS date, store, item, sales FROM raw_sales_data)
SELECT COUNT(*) AS total_records, MIN(date) AS first_date, MAX(date) AS last_date,
       COUNT(DISTINCT store) + COALESCE(MAX(CASE WHEN store IS NULL THEN 1 ELSE 0 END), 0) AS distinct_stores,
       COUNT(DISTINCT item) + COALESCE(MAX(CASE WHEN item IS NULL THEN 1 ELSE 0 END), 0) AS distinct_items,
       COUNT(date) AS date_non_null, COUNT(store) AS store_non_null, COUNT(item) AS item_non_null,
       COUNT(sales) AS sales_non_null,
       CASE WHEN COUNT(*) = 0 THEN NULL ELSE COUNT(sales) / COUNT(*) END AS sales_completeness,
       COUNT(sales) AS sales_count, AVG(sales) AS sales_mean, STDDEV_SAMP(sales) AS sales_stddev,
       MIN(sales) AS sales_min, MAX(sales) AS sales_max
FROM c
