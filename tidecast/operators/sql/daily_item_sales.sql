-- Units, lines and distinct orders per restaurant, item and UTC day.
WITH o AS (
  SELECT DISTINCT ON (order_id) order_id, lower(trim(restaurant_id)) AS restaurant_id,
         CAST(timezone('UTC', order_date) AS DATE) AS date
  FROM raw_orders WHERE restaurant_id IS NOT NULL)
SELECT o.restaurant_id, i.item_id, o.date, CAST(SUM(i.quantity) AS BIGINT) AS units,
       COUNT(*) AS lines, COUNT(DISTINCT i.order_id) AS orders
FROM o JOIN raw_order_items i ON i.order_id = o.order_id
GROUP BY 1, 2, 3
