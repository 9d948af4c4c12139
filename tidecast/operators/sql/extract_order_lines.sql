-- Every order row paired with its lines, values unchanged.
SELECT o.order_id, o.restaurant_id, o.customer_id, o.order_date, o.total_amount,
       i.item_id, i.item_name, i.quantity, i.unit_price
FROM raw_orders o JOIN raw_order_items i ON i.order_id = o.order_id
