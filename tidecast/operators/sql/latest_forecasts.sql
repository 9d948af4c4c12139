-- Newest stored row per store, item and forecast day (ties to the greater id).
SELECT id, created_at, store, item, forecast_date, yhat, yhat_lower, yhat_upper, model_version
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY store, item, forecast_date ORDER BY created_at DESC, id DESC) AS rn
      FROM stored_forecasts) WHERE rn = 1
