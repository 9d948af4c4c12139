-- Runs of days without orders of a restaurant, with the orders such days usually have.
WITH o AS (
  SELECT DISTINCT ON (order_id) order_id, lower(trim(restaurant_id)) AS restaurant_id,
         CAST(timezone('UTC', order_date) AS DATE) AS date
  FROM raw_orders WHERE restaurant_id IS NOT NULL),
n AS (SELECT restaurant_id, date, COUNT(*) AS n FROM o GROUP BY 1, 2),
days AS (
  SELECT restaurant_id, CAST(d AS DATE) AS date
  FROM (SELECT restaurant_id, unnest(generate_series(MIN(date), (SELECT MAX(date) FROM n), INTERVAL 1 DAY)) AS d FROM n GROUP BY 1)),
filled AS (
  SELECT days.*, n.n, AVG(COALESCE(n.n, 0)) OVER (PARTITION BY restaurant_id, isodow(date)) AS usual
  FROM days LEFT JOIN n USING (restaurant_id, date)),
missing AS (
  SELECT *, date - CAST(ROW_NUMBER() OVER (PARTITION BY restaurant_id ORDER BY date) AS INTEGER) AS run FROM filled WHERE n IS NULL)
SELECT restaurant_id, MIN(date) AS first_date, MAX(date) AS last_date, CAST(COUNT(*) AS INTEGER) AS gap_days, SUM(usual) AS usual_orders
FROM missing GROUP BY restaurant_id, run
