-- Newest forecasts of each request's store and items over its days.
WITH l AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY store, item, forecast_date
                                              ORDER BY created_at DESC, id DESC) AS rn
                 FROM stored_forecasts) WHERE rn = 1),
r AS (
  SELECT request_id,
         TRY_CAST(regexp_extract(lower(trim(restaurant_id)), '^restaurant_(\d+)$', 1) AS INTEGER) AS store,
         CASE WHEN forecast_days IS NULL THEN 7
              WHEN regexp_matches(trim(forecast_days), '^\d+$') THEN TRY_CAST(trim(forecast_days) AS HUGEINT) END AS days,
         COALESCE(start_date, CAST(timezone('UTC', requested_at) AS DATE) + 1) AS start,
         CASE WHEN item_ids IS NULL OR len(item_ids) = 0 THEN NULL
              ELSE list_distinct(list_filter(list_transform(item_ids,
                     lambda x: TRY_CAST(regexp_extract(lower(trim(x)), '^item_(\d+)$', 1) AS INTEGER)),
                     lambda x: x IS NOT NULL)) END AS items
  FROM forecast_requests)
SELECT r.request_id, l.store, l.item, l.forecast_date, l.yhat, l.yhat_lower, l.yhat_upper
FROM r JOIN l ON l.store = r.store
WHERE r.days IS NOT NULL AND l.forecast_date >= r.start AND (l.forecast_date - r.start) < r.days
  AND (r.items IS NULL OR list_contains(r.items, l.item))
