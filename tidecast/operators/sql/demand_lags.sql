-- Units of the same series one and seven calendar days earlier.
WITH o AS (
  SELECT DISTINCT ON (order_id) order_id, lower(trim(restaurant_id)) AS restaurant_id,
         CAST(timezone('UTC', order_date) AS DATE) AS date
  FROM raw_orders WHERE restaurant_id IS NOT NULL),
d AS (
  SELECT o.restaurant_id, i.item_id, o.date, CAST(SUM(i.quantity) AS BIGINT) AS units
  FROM o JOIN raw_order_items i ON i.order_id = o.order_id GROUP BY 1, 2, 3)
SELECT a.restaurant_id, a.item_id, a.date, a.units,
       CAST(l1.units AS DOUBLE) AS demand_lag_1, CAST(l7.units AS DOUBLE) AS demand_lag_7
FROM d a
LEFT JOIN d l1 ON l1.restaurant_id = a.restaurant_id AND l1.item_id = a.item_id AND l1.date = a.date - 1
LEFT JOIN d l7 ON l7.restaurant_id = a.restaurant_id AND l7.item_id = a.item_id AND l7.date = a.date - 7
