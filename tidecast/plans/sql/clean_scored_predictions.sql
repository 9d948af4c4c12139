-- Scored rows after each model's last training day, floored at zero (NaN as 0) and labelled.
WITH m AS (
  SELECT run_id, store, item, arg_max(start + CAST(t_scale AS INTEGER), saved_at) AS trained_to
  FROM saved_models GROUP BY 1, 2, 3),
b AS (SELECT run_id, store, item, CAST(substr(ds, 1, 10) AS DATE) AS forecast_date, yhat, yhat_lower, yhat_upper
      FROM prediction_batches)
SELECT b.run_id, b.store, b.item, b.forecast_date,
       CASE WHEN b.yhat IS NULL THEN NULL WHEN isnan(b.yhat) THEN 0.0 ELSE GREATEST(b.yhat, 0.0) END AS yhat,
       CASE WHEN b.yhat_lower IS NULL THEN NULL WHEN isnan(b.yhat_lower) THEN 0.0 ELSE GREATEST(b.yhat_lower, 0.0) END AS yhat_lower,
       CASE WHEN b.yhat_upper IS NULL THEN NULL WHEN isnan(b.yhat_upper) THEN 0.0 ELSE GREATEST(b.yhat_upper, 0.0) END AS yhat_upper,
       'ts-v1.1.7' AS model_version
FROM b JOIN m ON m.run_id = b.run_id AND m.store = b.store AND m.item = b.item
WHERE b.forecast_date > m.trained_to
