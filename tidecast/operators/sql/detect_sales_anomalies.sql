-- Sales days outside the bounds of the newest forecast made on or before them.
WITH a AS (
  SELECT store, item, CAST(timezone('UTC', date) AS DATE) AS d, MIN(sales) AS sales FROM raw_sales_data
  WHERE store IS NOT NULL AND item IS NOT NULL AND sales IS NOT NULL GROUP BY 1, 2, 3),
f AS (
  SELECT a.d, a.sales, s.*, ROW_NUMBER() OVER (PARTITION BY a.store, a.item, a.d ORDER BY created_at DESC, id DESC) AS rn
  FROM a JOIN stored_forecasts s ON s.store = a.store AND s.item = a.item AND s.forecast_date = a.d
  WHERE CAST(timezone('UTC', s.created_at) AS DATE) <= a.d),
m AS (
  SELECT *, CASE WHEN NOT isnan(yhat_upper) AND sales > yhat_upper THEN 'above'
                 WHEN NOT isnan(yhat_lower) AND sales < yhat_lower THEN 'below' END AS direction
  FROM f WHERE rn = 1)
SELECT store, item, d AS date, sales, yhat, yhat_lower, yhat_upper, direction,
       CASE direction WHEN 'above' THEN sales - yhat_upper ELSE yhat_lower - sales END AS excess
FROM m WHERE direction IS NOT NULL
