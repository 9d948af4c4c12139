-- For each entity row, the lags of the latest feature row of its key at or before its time and at most 365 days old.
WITH f AS (
  SELECT restaurant_id, item_id, demand_lag_1, demand_lag_7,
         CASE WHEN regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}Z?$')
              THEN TRY_CAST(replace(replace(order_date, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts
  FROM feature_rows),
e AS (SELECT ROW_NUMBER() OVER () AS eid, restaurant_id, item_id, timezone('UTC', event_timestamp) AS et FROM entity_rows),
c AS (
  SELECT e.eid, f.demand_lag_1, f.demand_lag_7,
         ROW_NUMBER() OVER (PARTITION BY e.eid ORDER BY f.ts DESC, f.demand_lag_1 DESC NULLS LAST,
                                                        f.demand_lag_7 DESC NULLS LAST) AS rn
  FROM e JOIN f ON f.restaurant_id = e.restaurant_id AND f.item_id = e.item_id
                AND f.ts <= e.et AND f.ts >= e.et - INTERVAL 365 DAY)
SELECT e.restaurant_id, e.item_id, timezone('UTC', e.et) AS event_timestamp, c.demand_lag_1, c.demand_lag_7
FROM e LEFT JOIN c ON c.eid = e.eid AND c.rn = 1
