-- Per restaurant and trading day: mean daily revenue over earlier trading days.
WITH o AS (
  SELECT DISTINCT ON (order_id) order_id, lower(trim(restaurant_id)) AS restaurant_id,
         CAST(timezone('UTC', order_date) AS DATE) AS date, total_amount
  FROM raw_orders WHERE restaurant_id IS NOT NULL),
r AS (SELECT restaurant_id, date, COALESCE(SUM(total_amount), 0) AS revenue FROM o GROUP BY 1, 2)
SELECT a.restaurant_id, a.date, AVG(p.revenue) AS restaurant_avg_revenue
FROM r a LEFT JOIN r p ON p.restaurant_id = a.restaurant_id AND p.date < a.date
GROUP BY 1, 2
