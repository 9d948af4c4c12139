-- Models of the newest run, one row per series (latest save).
SELECT run_id, store, item, start, t_scale, y_scale, k, m, sigma_obs, changepoints_t, delta, beta, n_obs, status, saved_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY store, item ORDER BY saved_at DESC) AS rn FROM saved_models
      WHERE run_id = (SELECT arg_max(run_id, saved_at) FROM saved_models)) WHERE rn = 1
