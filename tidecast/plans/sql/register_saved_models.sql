-- Registry record of every saved model: parameters, first five training rows, errors in training and 15 days after.
WITH m AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, store, item ORDER BY saved_at DESC) AS rn
                 FROM saved_models) WHERE rn = 1),
a AS (
  SELECT store, item, CAST(timezone('UTC', date) AS DATE) AS ds, MIN(sales) AS y FROM raw_sales_data
  WHERE store IS NOT NULL AND item IS NOT NULL AND sales IS NOT NULL GROUP BY 1, 2, 3),
p AS (
  SELECT m.*, a.ds, a.y, a.ds <= start + CAST(t_scale AS INTEGER) AS train, (a.ds - start) / t_scale AS t,
         CAST(a.ds - DATE '1970-01-01' AS DOUBLE) AS dd
  FROM m JOIN a ON a.store = m.store AND a.item = m.item
               AND a.ds BETWEEN m.start AND m.start + CAST(t_scale AS INTEGER) + 15),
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
e AS (
  SELECT p.run_id, p.store, p.item, p.ds, p.y, p.train,
         CASE WHEN status = 'ok' AND delta IS NOT NULL AND changepoints_t IS NOT NULL AND s IS NOT NULL AND k IS NOT NULL
                   AND m IS NOT NULL THEN
           p.y - greatest(0.0, y_scale * (k * t + m + s
             + COALESCE(list_sum(list_transform(list_zip(delta, changepoints_t), lambda x: x[1] * greatest(p.t - x[2], 0.0))), 0.0)))
         END AS err
  FROM p JOIN seasonal USING (run_id, store, item, ds)),
g AS (
  SELECT run_id, store, item,
         list({'ds': ds, 'y': y} ORDER BY ds) FILTER (WHERE train) AS examples,
         COUNT(*) FILTER (WHERE train) AS n_train, AVG(abs(err)) FILTER (WHERE train) AS mae_train,
         AVG(err * err) FILTER (WHERE train) AS mse_train, COUNT(*) FILTER (WHERE NOT train) AS n_test,
         AVG(abs(err)) FILTER (WHERE NOT train) AS mae_test, AVG(err * err) FILTER (WHERE NOT train) AS mse_test
  FROM e GROUP BY 1, 2, 3)
SELECT m.run_id, m.store, m.item, m.status, m.params_json, COALESCE(g.examples[1:5], []) AS input_example,
       COALESCE(n_train, 0) AS n_train, mae_train, mse_train, COALESCE(n_test, 0) AS n_test, mae_test, mse_test
FROM m LEFT JOIN g USING (run_id, store, item)
