-- Mean and sample standard deviation of units over the previous seven calendar days.
WITH o AS (
  SELECT DISTINCT ON (order_id) order_id, lower(trim(restaurant_id)) AS restaurant_id,
         CAST(timezone('UTC', order_date) AS DATE) AS date
  FROM raw_orders WHERE restaurant_id IS NOT NULL),
d AS (
  SELECT o.restaurant_id, i.item_id, o.date, SUM(i.quantity) AS units
  FROM o JOIN raw_order_items i ON i.order_id = o.order_id GROUP BY 1, 2, 3)
SELECT a.restaurant_id, a.item_id, a.date,
       AVG(p.units) AS demand_rolling_mean_7, STDDEV_SAMP(p.units) AS demand_rolling_std_7
FROM d a
LEFT JOIN d p ON p.restaurant_id = a.restaurant_id AND p.item_id = a.item_id
             AND p.date BETWEEN a.date - 7 AND a.date - 1
GROUP BY 1, 2, 3
