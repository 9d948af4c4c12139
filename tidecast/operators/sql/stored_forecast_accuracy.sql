-- Stored forecasts against actual sales, per model version.
WITH a AS (
  SELECT store, item, CAST(timezone('UTC', date) AS DATE) AS d, MIN(sales) AS actual FROM raw_sales_data
  WHERE store IS NOT NULL AND item IS NOT NULL AND sales IS NOT NULL GROUP BY 1, 2, 3)
SELECT f.model_version, COUNT(*) AS matched, AVG(ABS(f.yhat - a.actual)) AS mae, AVG(f.yhat - a.actual) AS bias,
       AVG(CASE WHEN f.yhat_lower IS NOT NULL AND f.yhat_upper IS NOT NULL THEN
                CASE WHEN a.actual BETWEEN f.yhat_lower AND f.yhat_upper THEN 1.0 ELSE 0.0 END END) AS coverage
FROM stored_forecasts f JOIN a ON f.store = a.store AND f.item = a.item AND f.forecast_date = a.d
GROUP BY 1
