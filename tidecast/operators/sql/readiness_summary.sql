-- Share of series with store <= 5 and item <= 15 whose span reaches 90 days.
WITH s AS (
  SELECT store, item, MAX(d) - MIN(d) + 1 AS days
  FROM (SELECT store, item, CAST(timezone('UTC', date) AS DATE) AS d FROM raw_sales_data
        WHERE store <= 5 AND item <= 15)
  GROUP BY 1, 2)
SELECT COUNT(*) AS series_in_scope, COUNT(*) FILTER (WHERE days >= 90) AS sufficient_series,
       CASE WHEN COUNT(*) = 0 THEN NULL ELSE COUNT(*) FILTER (WHERE days >= 90) / COUNT(*) END AS ready_share
FROM s
