-- The 34 yearly, weekly and daily sine and cosine terms of every distinct sales date.
WITH d AS (SELECT DISTINCT CAST(timezone('UTC', date) AS DATE) AS ds FROM raw_sales_data),
terms AS (
  SELECT off + 2 * (i - 1) + k AS j, period, i, k
  FROM (VALUES (365.25, 10, 0), (7.0, 3, 20), (1.0, 4, 26)) s(period, n, off),
       LATERAL range(1, n + 1) r(i), (VALUES (0), (1)) kk(k))
SELECT ds, list(CASE k WHEN 0 THEN sin(2 * pi() * ((i * CAST(ds - DATE '1970-01-01' AS DOUBLE)) % period) / period)
                       ELSE cos(2 * pi() * ((i * CAST(ds - DATE '1970-01-01' AS DOUBLE)) % period) / period) END
                ORDER BY j) AS terms
FROM d, terms GROUP BY ds
