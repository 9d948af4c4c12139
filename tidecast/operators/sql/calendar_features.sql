-- Calendar features of every distinct UTC sales date.
WITH d AS (SELECT DISTINCT CAST(timezone('UTC', date) AS DATE) AS date FROM raw_sales_data)
SELECT date, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
       CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day_of_month,
       CAST(dayofyear(date) AS INTEGER) AS day_of_year,
       CAST(date - (SELECT MIN(date) FROM d) AS INTEGER) AS days_since_start
FROM d
