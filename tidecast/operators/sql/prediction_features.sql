-- The 12-value model input of each entity row.
WITH f AS (
  SELECT *, CASE WHEN regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}Z?$')
                 THEN TRY_CAST(replace(replace(order_date, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts
  FROM feature_rows),
e AS (SELECT ROW_NUMBER() OVER () AS eid, restaurant_id, item_id, timezone('UTC', event_timestamp) AS et FROM entity_rows),
c AS (
  SELECT e.eid, f.*,
         ROW_NUMBER() OVER (PARTITION BY e.eid ORDER BY f.ts DESC, f.demand_lag_1 DESC NULLS LAST,
                                                        f.demand_lag_7 DESC NULLS LAST) AS rn
  FROM e JOIN f ON f.restaurant_id = e.restaurant_id AND f.item_id = e.item_id
                AND f.ts <= e.et AND f.ts >= e.et - INTERVAL 365 DAY)
SELECT e.restaurant_id, e.item_id, timezone('UTC', e.et) AS event_timestamp,
       [CAST(CAST(('0x' || substr(md5(e.restaurant_id), 1, 8)) AS UBIGINT) % 100 AS DOUBLE),
        CAST(CAST(('0x' || substr(md5(e.item_id), 1, 8)) AS UBIGINT) % 50 AS DOUBLE),
        CAST(isodow(CAST(e.et AS DATE)) - 1 AS DOUBLE), CAST(month(CAST(e.et AS DATE)) AS DOUBLE),
        CASE WHEN isodow(CAST(e.et AS DATE)) >= 6 THEN 1.0 ELSE 0.0 END,
        COALESCE(CASE WHEN isnan(c.demand_lag_1) THEN NULL ELSE CAST(c.demand_lag_1 AS DOUBLE) END, 25.0),
        COALESCE(CASE WHEN isnan(c.demand_lag_7) THEN NULL ELSE CAST(c.demand_lag_7 AS DOUBLE) END, 30.0),
        COALESCE(CASE WHEN isnan(c.demand_rolling_mean_7) THEN NULL ELSE CAST(c.demand_rolling_mean_7 AS DOUBLE) END, 28.0),
        COALESCE(CASE WHEN isnan(c.demand_rolling_std_7) THEN NULL ELSE CAST(c.demand_rolling_std_7 AS DOUBLE) END, 5.0),
        COALESCE(CASE WHEN isnan(c.item_avg_quantity) THEN NULL ELSE CAST(c.item_avg_quantity AS DOUBLE) END, 40.0),
        COALESCE(CASE WHEN isnan(c.restaurant_avg_revenue) THEN NULL ELSE CAST(c.restaurant_avg_revenue AS DOUBLE) END, 15000.0),
        100.0] AS features
FROM e LEFT JOIN c ON c.eid = e.eid AND c.rn = 1
