-- Distinct restaurant ids exactly as spelled.
SELECT DISTINCT restaurant_id FROM raw_orders
