-- The demand feature view: lags, rolling statistics, item and restaurant averages and calendar values per restaurant, item and day.
WITH o AS (
  SELECT DISTINCT ON (order_id) order_id, lower(trim(restaurant_id)) AS restaurant_id,
         CAST(timezone('UTC', order_date) AS DATE) AS date, total_amount
  FROM raw_orders WHERE restaurant_id IS NOT NULL),
d AS (
  SELECT o.restaurant_id, i.item_id, o.date, SUM(i.quantity) AS units
  FROM o JOIN raw_order_items i ON i.order_id = o.order_id GROUP BY 1, 2, 3),
lags AS (
  SELECT a.restaurant_id, a.item_id, a.date, l1.units AS lag1, l7.units AS lag7
  FROM d a
  LEFT JOIN d l1 ON l1.restaurant_id = a.restaurant_id AND l1.item_id = a.item_id AND l1.date = a.date - 1
  LEFT JOIN d l7 ON l7.restaurant_id = a.restaurant_id AND l7.item_id = a.item_id AND l7.date = a.date - 7),
roll AS (
  SELECT a.restaurant_id, a.item_id, a.date, AVG(p.units) AS mean7, STDDEV_SAMP(p.units) AS std7
  FROM d a LEFT JOIN d p ON p.restaurant_id = a.restaurant_id AND p.item_id = a.item_id
                        AND p.date BETWEEN a.date - 7 AND a.date - 1
  GROUP BY 1, 2, 3),
k AS (SELECT DISTINCT item_id, date FROM d),
ia AS (SELECT k.item_id, k.date, AVG(p.units) AS item_avg FROM k LEFT JOIN d p ON p.item_id = k.item_id AND p.date < k.date
       GROUP BY 1, 2),
r AS (SELECT restaurant_id, date, COALESCE(SUM(total_amount), 0) AS revenue FROM o GROUP BY 1, 2),
ra AS (SELECT a.restaurant_id, a.date, AVG(p.revenue) AS rest_avg FROM r a
       LEFT JOIN r p ON p.restaurant_id = a.restaurant_id AND p.date < a.date GROUP BY 1, 2)
SELECT l.restaurant_id, l.item_id, timezone('UTC', CAST(l.date AS TIMESTAMP)) AS event_timestamp,
       CAST(l.lag1 AS FLOAT) AS demand_lag_1, CAST(l.lag7 AS FLOAT) AS demand_lag_7,
       CAST(roll.mean7 AS FLOAT) AS demand_rolling_mean_7, CAST(roll.std7 AS FLOAT) AS demand_rolling_std_7,
       CAST(ia.item_avg AS FLOAT) AS item_avg_quantity, CAST(ra.rest_avg AS FLOAT) AS restaurant_avg_revenue,
       CAST(isodow(l.date) - 1 AS BIGINT) AS day_of_week,
       CAST(CASE WHEN isodow(l.date) >= 6 THEN 1 ELSE 0 END AS BIGINT) AS is_weekend
FROM lags l
JOIN roll ON roll.restaurant_id = l.restaurant_id AND roll.item_id = l.item_id AND roll.date = l.date
LEFT JOIN ia ON ia.item_id = l.item_id AND ia.date = l.date
LEFT JOIN ra ON ra.restaurant_id = l.restaurant_id AND ra.date = l.date
