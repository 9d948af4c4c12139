-- Daily units with every day between a series' first and last sale present.
WITH o AS (
  SELECT DISTINCT ON (order_id) order_id, lower(trim(restaurant_id)) AS restaurant_id,
         CAST(timezone('UTC', order_date) AS DATE) AS date
  FROM raw_orders WHERE restaurant_id IS NOT NULL),
d AS (
  SELECT o.restaurant_id, i.item_id, o.date, SUM(i.quantity) AS units
  FROM o JOIN raw_order_items i ON i.order_id = o.order_id GROUP BY 1, 2, 3),
b AS (SELECT restaurant_id, item_id, MIN(date) AS lo, MAX(date) AS hi FROM d GROUP BY 1, 2),
c AS (
  SELECT restaurant_id, item_id, CAST(g AS DATE) AS date
  FROM b, LATERAL generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) t(g))
SELECT c.restaurant_id, c.item_id, c.date, CAST(COALESCE(d.units, 0) AS BIGINT) AS units,
       d.date IS NULL AS filled
FROM c LEFT JOIN d ON d.restaurant_id = c.restaurant_id AND d.item_id = c.item_id AND d.date = c.date
