-- The 15 days after each usable model's last training day.
WITH m AS (
  SELECT run_id, store, item, start + CAST(t_scale AS INTEGER) AS last
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, store, item ORDER BY saved_at DESC) AS rn FROM saved_models WHERE status = 'ok')
  WHERE rn = 1)
SELECT run_id, store, item, CAST(last + CAST(g AS INTEGER) AS DATE) AS ds, CAST(g AS INTEGER) AS h
FROM m, range(1, 16) t(g)
