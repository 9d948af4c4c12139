-- Trend with its bounds and the yearly, weekly and daily parts for the 15 days after training.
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
parts AS (
  SELECT p.run_id, p.store, p.item, p.ds, terms.period,
         CASE WHEN COUNT(p.beta[terms.j]) = COUNT(*) THEN
         SUM(p.beta[terms.j] * CASE terms.k WHEN 0 THEN sin(2 * pi() * ((terms.i * p.dd) % terms.period) / terms.period)
                                            ELSE cos(2 * pi() * ((terms.i * p.dd) % terms.period) / terms.period) END) END AS s
  FROM p, terms GROUP BY 1, 2, 3, 4, 5),
seasonal AS (
  SELECT run_id, store, item, ds,
         SUM(CASE WHEN period = 365.25 THEN s END) AS yearly, SUM(CASE WHEN period = 7.0 THEN s END) AS weekly,
         SUM(CASE WHEN period = 1.0 THEN s END) AS daily
  FROM parts GROUP BY 1, 2, 3, 4),
scored AS (
  SELECT p.run_id, p.store, p.item, p.ds,
         p.y_scale * (p.k * p.t + p.m
                      + COALESCE(list_sum(list_transform(list_zip(p.delta, p.changepoints_t),
                                                         lambda x: x[1] * greatest(p.t - x[2], 0.0))), 0.0)) AS trend,
         p.y_scale * seasonal.yearly AS yearly, p.y_scale * seasonal.weekly AS weekly, p.y_scale * seasonal.daily AS daily,
         1.959964 * p.y_scale * sqrt((2.0 / 3.0) * COALESCE(len(p.changepoints_t), 0)
               * pow(COALESCE(list_sum(list_transform(p.delta, lambda x: abs(x))) / NULLIF(len(p.delta), 0), 0.0), 2)
               * pow(greatest(p.t - 1, 0.0), 3)) AS half
  FROM p JOIN seasonal USING (run_id, store, item, ds))
SELECT run_id, store, item, ds, trend, trend - half AS trend_lower, trend + half AS trend_upper, yearly, weekly, daily,
       yearly + weekly + daily AS additive_terms, 0.0 AS multiplicative_terms, trend + yearly + weekly + daily AS yhat
FROM scored
