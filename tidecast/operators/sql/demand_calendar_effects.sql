-- Yearly wave, weekend lift, holiday lift and days since start of every distinct sales date.
WITH d AS (SELECT DISTINCT CAST(timezone('UTC', date) AS DATE) AS date FROM raw_sales_data)
SELECT date, 30 * sin(2 * pi() * dayofyear(date) / 365.25) AS yearly,
       CAST(CASE WHEN isodow(date) >= 6 THEN 15 ELSE 0 END AS INTEGER) AS weekend,
       CAST(CASE WHEN (month(date), day(date)) IN ((1, 1), (7, 4), (11, 24), (12, 25)) THEN 50
                 WHEN month(date) = 12 AND day(date) >= 16 THEN 25 ELSE 0 END AS INTEGER) AS holiday,
       CAST(date - (SELECT MIN(date) FROM d) AS INTEGER) AS days_since_start
FROM d
