-- Current name and price of each menu item, with its first and last order day.
WITH o AS (SELECT DISTINCT order_id, order_date FROM raw_orders),
l AS (
  SELECT i.item_id, i.order_id, i.unit_price, o.order_date, CAST(timezone('UTC', o.order_date) AS DATE) AS d,
         regexp_replace(trim(i.item_name, ' '), ' +', ' ', 'g') AS spelling
  FROM raw_order_items i JOIN o USING (order_id)),
current_name AS (
  SELECT item_id, lower(spelling) AS name,
         ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY order_date DESC, order_id DESC, lower(spelling)) AS rn FROM l),
spelled AS (
  SELECT l.item_id, l.spelling, ROW_NUMBER() OVER (PARTITION BY l.item_id ORDER BY COUNT(*) DESC, l.spelling) AS rn
  FROM l JOIN current_name c ON c.item_id = l.item_id AND c.rn = 1 AND c.name = lower(l.spelling) GROUP BY 1, 2),
priced AS (
  SELECT item_id, unit_price,
         ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY order_date DESC, order_id DESC, unit_price DESC) AS rn
  FROM l WHERE unit_price IS NOT NULL)
SELECT l.item_id, any_value(s.spelling) AS item_name, any_value(p.unit_price) AS unit_price,
       MIN(l.d) AS first_ordered, MAX(l.d) AS last_ordered
FROM l JOIN spelled s ON s.item_id = l.item_id AND s.rn = 1 LEFT JOIN priced p ON p.item_id = l.item_id AND p.rn = 1
GROUP BY 1
