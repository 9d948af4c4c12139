-- One notice per (UTC creation day, model version) group of the forecast table: row count and first five rows.
WITH s AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS run_date, model_version, store, item, forecast_date, id,
         yhat, yhat_lower, yhat_upper,
         ROW_NUMBER() OVER (PARTITION BY CAST(timezone('UTC', created_at) AS DATE), model_version
                            ORDER BY store, item, forecast_date, id) AS rn
  FROM stored_forecasts)
SELECT run_date, model_version, 'new_predictions' AS type, COUNT(*) AS count,
       list({'store': store, 'item': item, 'forecast_date': forecast_date, 'yhat': yhat,
             'yhat_lower': yhat_lower, 'yhat_upper': yhat_upper} ORDER BY rn) FILTER (WHERE rn <= 5) AS predictions
FROM s GROUP BY 1, 2
