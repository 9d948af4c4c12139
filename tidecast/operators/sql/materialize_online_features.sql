-- Newest feature row of each restaurant and item within 365 days of the latest event time.
WITH f AS (
  SELECT *, CASE WHEN regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}Z?$')
                 THEN TRY_CAST(replace(replace(order_date, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts
  FROM feature_rows),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY restaurant_id, item_id ORDER BY ts DESC,
      demand_lag_1 DESC NULLS LAST, demand_lag_7 DESC NULLS LAST, demand_rolling_mean_7 DESC NULLS LAST,
      demand_rolling_std_7 DESC NULLS LAST, item_avg_quantity DESC NULLS LAST, restaurant_avg_revenue DESC NULLS LAST,
      day_of_week DESC NULLS LAST, is_weekend DESC NULLS LAST) AS rn
  FROM f WHERE ts >= (SELECT MAX(ts) FROM f) - INTERVAL 365 DAY)
SELECT restaurant_id, item_id, timezone('UTC', ts) AS event_timestamp, demand_lag_1, demand_lag_7,
       demand_rolling_mean_7, demand_rolling_std_7, item_avg_quantity, restaurant_avg_revenue, day_of_week, is_weekend
FROM r WHERE rn = 1
