-- Per item and day: mean daily units across restaurants over all earlier days.
WITH o AS (
  SELECT DISTINCT ON (order_id) order_id, lower(trim(restaurant_id)) AS restaurant_id,
         CAST(timezone('UTC', order_date) AS DATE) AS date
  FROM raw_orders WHERE restaurant_id IS NOT NULL),
d AS (
  SELECT o.restaurant_id, i.item_id, o.date, SUM(i.quantity) AS units
  FROM o JOIN raw_order_items i ON i.order_id = o.order_id GROUP BY 1, 2, 3),
k AS (SELECT DISTINCT item_id, date FROM d)
SELECT k.item_id, k.date, AVG(p.units) AS item_avg_quantity
FROM k LEFT JOIN d p ON p.item_id = k.item_id AND p.date < k.date
GROUP BY 1, 2
