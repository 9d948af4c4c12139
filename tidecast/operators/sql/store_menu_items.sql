-- Distinct items with their names ordered at restaurant rst-00-00001.
SELECT DISTINCT i.item_id, i.item_name
FROM raw_order_items i
WHERE i.order_id IN (SELECT order_id FROM raw_orders WHERE restaurant_id = 'rst-00-00001')
