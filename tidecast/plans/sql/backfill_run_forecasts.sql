-- Every run's usable models 15 days ahead, cut at each series' last sale day, floored and labelled.
WITH m AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, store, item ORDER BY saved_at DESC) AS rn
                 FROM saved_models WHERE status = 'ok') WHERE rn = 1),
d AS (
  SELECT m.*, CAST(start + CAST(t_scale AS INTEGER) + CAST(g AS INTEGER) AS DATE) AS ds
  FROM m, range(1, 16) r(g)),
p AS (SELECT d.*, (ds - start) / t_scale AS t, CAST(ds - DATE '1970-01-01' AS DOUBLE) AS dd FROM d),
terms AS (
  SELECT off + 2 * (i - 1) + k + 1 AS j, period, i, k
  FROM (VALUES (365.25, 10, 0), (7.0, 3, 20), (1.0, 4, 26)) s(period, n, off),
       LATERAL range(1, n + 1) r(i), (VALUES (0), (1)) kk(k)),
seasonal AS (
  SELECT p.run_id, p.store, p.item, p.ds,
         CASE WHEN COUNT(p.beta[terms.j]) = COUNT(*) THEN
         SUM(p.beta[terms.j] * CASE terms.k WHEN 0 THEN sin(2 * pi() * ((terms.i * p.dd) % terms.period) / terms.period)
                                            ELSE cos(2 * pi() * ((terms.i * p.dd) % terms.period) / terms.period) END) END AS s
  FROM p, terms GROUP BY 1, 2, 3, 4),
scored AS (
  SELECT p.run_id, p.store, p.item, p.ds,
         p.y_scale * (p.k * p.t + p.m
                      + COALESCE(list_sum(list_transform(list_zip(p.delta, p.changepoints_t),
                                                         lambda x: x[1] * greatest(p.t - x[2], 0.0))), 0.0)
                      + seasonal.s) AS yhat,
         1.959964 * p.y_scale * sqrt(p.sigma_obs * p.sigma_obs
             + (2.0 / 3.0) * COALESCE(len(p.changepoints_t), 0)
               * pow(COALESCE(list_sum(list_transform(p.delta, lambda x: abs(x))) / NULLIF(len(p.delta), 0), 0.0), 2)
               * pow(greatest(p.t - 1, 0.0), 3)) AS half
  FROM p JOIN seasonal USING (run_id, store, item, ds)),
last_sale AS (
  SELECT store, item, MAX(CAST(timezone('UTC', date) AS DATE)) AS last_day FROM raw_sales_data
  WHERE store IS NOT NULL AND item IS NOT NULL GROUP BY 1, 2),
kept AS (SELECT s.* FROM scored s JOIN last_sale l ON l.store = s.store AND l.item = s.item WHERE s.ds > l.last_day)
SELECT run_id, store, item, ds AS forecast_date,
       CASE WHEN yhat IS NULL THEN NULL WHEN isnan(yhat) THEN 0.0 ELSE greatest(yhat, 0.0) END AS yhat,
       CASE WHEN yhat - half IS NULL THEN NULL WHEN isnan(yhat - half) THEN 0.0 ELSE greatest(yhat - half, 0.0) END AS yhat_lower,
       CASE WHEN yhat + half IS NULL THEN NULL WHEN isnan(yhat + half) THEN 0.0 ELSE greatest(yhat + half, 0.0) END AS yhat_upper,
       'ts-v1.1.7' AS model_version
FROM kept
