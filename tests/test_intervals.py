"""Simulated forecast bounds against an independent large simulation."""

import datetime as dt

import numpy as np
import pytest

from tidecast.plans.scoring import forecast_intervals, sampled_forecast_intervals

DDL = ("run_id string, store int, item int, start date, t_scale double, y_scale double, k double, m double, "
       "sigma_obs double, changepoints_t array<double>, delta array<double>, beta array<double>, n_obs int, "
       "status string")


def _model(delta_size):
    cps = [j / 30 for j in range(1, 25)]
    delta = [delta_size * (-1) ** j for j in range(24)]
    return ("r", 1, 1, dt.date(2025, 1, 1), 90.0, 100.0, 0.1, 0.5, 0.05, cps, delta, [0.0] * 34, 91, "ok")


def _exact_quantiles(t, base, y_scale, sigma, s, b, draws=400_000, seed=5):
    rng = np.random.default_rng(seed)
    t_max = t.max()
    counts = rng.poisson(s * (t_max - 1), size=draws)
    owner = np.repeat(np.arange(draws), counts)
    when = 1 + rng.random(counts.sum()) * (t_max - 1)
    size = rng.laplace(0, b, size=counts.sum())
    lo, hi, sd = [], [], []
    for ti, bi in zip(t, base):
        dev = np.bincount(owner, weights=size * np.maximum(ti - when, 0), minlength=draws)
        sim = y_scale * (bi + dev + rng.normal(0, sigma, draws))
        lo.append(np.quantile(sim, 0.025))
        hi.append(np.quantile(sim, 0.975))
        sd.append(sim.std())
    return np.array(lo), np.array(hi), np.array(sd)


@pytest.mark.parametrize("delta_size", [0.0, 0.02])
def test_sampled_bounds_within_tolerance(spark, delta_size):
    model = spark.createDataFrame([_model(delta_size)], DDL)
    sampled = sampled_forecast_intervals(model).orderBy("forecast_date").collect()
    closed = forecast_intervals(model).orderBy("ds").collect()
    assert len(sampled) == 15
    t = np.array([(r.forecast_date - dt.date(2025, 1, 1)).days / 90.0 for r in sampled])
    base = np.array([r.yhat for r in closed]) / 100.0
    lo, hi, sd = _exact_quantiles(t, base, 100.0, 0.05, 24, delta_size)
    got_lo = np.array([r.yhat_lower for r in sampled])
    got_hi = np.array([r.yhat_upper for r in sampled])
    assert np.all(np.abs(got_lo - lo) <= 0.3 * sd)
    assert np.all(np.abs(got_hi - hi) <= 0.3 * sd)
    assert [round(r.yhat, 9) for r in sampled] == [round(r.yhat, 9) for r in closed]
