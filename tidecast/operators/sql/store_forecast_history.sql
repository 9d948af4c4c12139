-- Every stored forecast of store 1, all batches.
SELECT * FROM stored_forecasts WHERE store = 1 ORDER BY forecast_date, item, id
