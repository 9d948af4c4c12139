-- Per month and feature: values present and missing, and the greatest distance to the distribution of the 91 days before.
WITH r AS (
  SELECT CASE WHEN regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}Z?$')
              THEN CAST(TRY_CAST(replace(replace(order_date, 'T', ' '), 'Z', '') AS TIMESTAMP) AS DATE) END AS day,
         demand_lag_1, demand_lag_7, demand_rolling_mean_7, demand_rolling_std_7, item_avg_quantity, restaurant_avg_revenue
  FROM feature_rows),
v AS (
  SELECT day, feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM r UNPIVOT INCLUDE NULLS (value FOR feature IN (demand_lag_1, demand_lag_7, demand_rolling_mean_7, demand_rolling_std_7,
                                                      item_avg_quantity, restaurant_avg_revenue))
  WHERE day IS NOT NULL),
m AS (SELECT DISTINCT CAST(date_trunc('month', day) AS DATE) AS month FROM v),
s AS (
  SELECT month, feature, value, CAST(day >= month AS INTEGER) AS now
  FROM m JOIN v ON day >= month - 91 AND day < month + INTERVAL 1 MONTH),
t AS (
  SELECT month, feature, COUNT(value) FILTER (now = 1) AS n, COUNT(value) FILTER (now = 0) AS baseline_n,
         COUNT(*) FILTER (now = 1) AS rows_now, COUNT(*) FILTER (now = 0) AS rows_before
  FROM s GROUP BY 1, 2),
c AS (
  SELECT month, feature, SUM(now) OVER w AS below, SUM(1 - now) OVER w AS baseline_below
  FROM s WHERE value IS NOT NULL WINDOW w AS (PARTITION BY month, feature ORDER BY value)),
d AS (
  SELECT month, feature, MAX(abs(below / n - baseline_below / baseline_n)) AS drift
  FROM c JOIN t USING (month, feature) WHERE n > 0 AND baseline_n > 0 GROUP BY 1, 2)
SELECT month, feature, n, baseline_n, (rows_now - n) / rows_now AS missing_share,
       CASE WHEN rows_before > 0 THEN (rows_before - baseline_n) / rows_before END AS baseline_missing_share, drift
FROM t LEFT JOIN d USING (month, feature)
