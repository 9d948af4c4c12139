-- Per creation day and model version: series, rows, first and last forecast day.
SELECT CAST(timezone('UTC', created_at) AS DATE) AS run_date, model_version,
       COUNT(DISTINCT (store, item)) AS series, COUNT(*) AS rows,
       MIN(forecast_date) AS first_forecast_date, MAX(forecast_date) AS last_forecast_date
FROM stored_forecasts GROUP BY 1, 2
