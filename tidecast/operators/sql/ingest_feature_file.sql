-- Feature file rows whose order date text parses, with the parsed UTC event time.
WITH f AS (
  SELECT *, CASE WHEN regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}Z?$')
                 THEN TRY_CAST(replace(replace(order_date, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts
  FROM feature_rows)
SELECT restaurant_id, item_id, timezone('UTC', ts) AS event_timestamp, demand_lag_1, demand_lag_7,
       demand_rolling_mean_7, demand_rolling_std_7, item_avg_quantity, restaurant_avg_revenue, day_of_week, is_weekend
FROM f WHERE ts IS NOT NULL
