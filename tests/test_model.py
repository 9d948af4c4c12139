"""The model: changepoint placement, the MAP fit and JVM-side scoring.

Known values are two fitted models of 91 daily points each: their training
values, stored coefficients and objective, and the 15-day forecast their
coefficients give under the model's equations."""

import datetime as dt

import numpy as np
import pytest

from tidecast.model import solver
from tidecast.model.solver import changepoint_rows, fit_series, fourier_terms, objective

KNOWN = {
    "A": dict(start="2025-04-26", y_scale=238, k=0.0567054, m=0.01101, sigma=0.0578562, lp=214.158,
              y=[212, 181, 195, 181, 185, 218, 200, 197, 203, 184, 195, 197, 223, 165, 208, 203, 206, 197, 200,
                 196, 176, 222, 215, 202, 206, 193, 208, 191, 196, 199, 183, 174, 206, 185, 181, 200, 238, 161,
                 164, 155, 172, 178, 181, 180, 174, 163, 175, 186, 179, 196, 198, 170, 162, 152, 157, 154, 187,
                 181, 170, 141, 179, 150, 139, 163, 206, 147, 147, 148, 148, 188, 166, 179, 151, 129, 140, 136,
                 144, 177, 154, 139, 166, 152, 146, 166, 158, 120, 147, 110, 139, 106, 124],
              beta=[-0.154515, -0.158587, -0.0478619, 0.20052, 0.361413, 0.040974, -0.207473, -0.262443,
                    -0.280135, -0.0994752, 0.233989, 0.561896, 0.190084, 0.112801, 0.140783, -0.894895,
                    0.151283, -0.838858, 0.0434522, -0.260072, 0.0355863, -0.0171092, -0.0290437, 0.00426659,
                    -0.00260505, 0.00529124, 1.07933e-07, 0.0792276, 2.15969e-07, 0.0792276, 1.44102e-07,
                    0.0792276, 4.32594e-07, 0.0792276],
              yhat=[124.86, 118.24, 94.2, 80.14, 79.61, 72.97, 61.78, 69.6, 60.37, 34.07, 18.13, 16.18, 8.61,
                    -2.95, 5.12]),
    "B": dict(start="2025-04-30", y_scale=220, k=0.173092, m=0.0450342, sigma=0.0626067, lp=206.22,
              y=[196, 164, 193, 194, 198, 216, 198, 180, 185, 182, 208, 210, 220, 163, 190, 186, 204, 209, 212,
                 193, 173, 205, 198, 199, 218, 205, 205, 188, 178, 180, 179, 186, 218, 182, 178, 182, 220, 157,
                 176, 167, 168, 175, 163, 161, 170, 175, 186, 182, 175, 177, 179, 166, 174, 164, 154, 151, 169,
                 162, 166, 152, 190, 147, 136, 145, 188, 194, 159, 160, 144, 134, 147, 160, 148, 140, 151, 132,
                 140, 159, 135, 135, 178, 163, 143, 163, 140, 102, 143, 121, 151, 103, 120],
              beta=[-0.658303, -0.20798, 0.417327, 0.0226583, 0.337065, 0.499319, -0.567274, -0.629503,
                    0.166708, -0.241005, 0.11065, 1.03755, -0.258601, -0.132223, 0.566613, -1.14736, 0.677082,
                    -0.418693, 0.121173, 0.0371533, 0.0245351, -0.0160183, -0.0185366, 0.00995853, 0.00533199,
                    -0.00586214, 4.23584e-08, 0.182585, 8.48875e-08, 0.182585, -1.73044e-07, 0.182585,
                    1.69665e-07, 0.182585],
              yhat=[107.32, 101.05, 97.09, 96.53, 99.09, 81.89, 73.07, 78.01, 78.82, 84.27, 95.6, 112.63,
                    112.51, 123.39, 150.58]),
}
KNOWN_ROWS = [3, 6, 9, 11, 14, 17, 20, 23, 26, 28, 31, 34, 37, 40, 43, 45, 48, 51, 54, 57, 60, 62, 65, 68, 71]


def _setup(g):
    d0 = (dt.date.fromisoformat(g["start"]) - dt.date(1970, 1, 1)).days
    days = d0 + np.arange(91)
    t = np.arange(91) / 90.0
    cps = t[KNOWN_ROWS]
    design = np.column_stack([t, np.ones(91), np.maximum(t[:, None] - cps[None, :], 0), fourier_terms(days)])
    return d0, days, t, cps, design


def test_changepoint_rows_match_known_grid():
    assert changepoint_rows(91) == KNOWN_ROWS
    assert changepoint_rows(1) == [] and changepoint_rows(2) == []
    assert changepoint_rows(10) == list(range(1, 8))


@pytest.mark.parametrize("name", ["A", "B"])
def test_stored_coefficients_reproduce_objective(name):
    g = KNOWN[name]
    _, _, _, cps, design = _setup(g)
    theta = np.r_[g["k"], g["m"], np.zeros(len(cps)), g["beta"]]
    y = np.array(g["y"], float) / g["y_scale"]
    assert objective(y, design, theta, g["sigma"], len(cps)) == pytest.approx(-g["lp"], abs=1e-3)


@pytest.mark.parametrize("name", ["A", "B"])
def test_fresh_fit_reaches_the_stored_optimum(name):
    g = KNOWN[name]
    _, days, t, cps, design = _setup(g)
    y = np.array(g["y"], float) / g["y_scale"]
    fit = fit_series(t, y, days, cps)
    assert fit.objective <= -g["lp"] + 0.001
    stored = np.r_[g["k"], g["m"], np.zeros(len(cps)), g["beta"]]
    ours = np.r_[fit.k, fit.m, fit.delta, fit.beta]
    assert np.max(np.abs(g["y_scale"] * design @ (ours - stored))) < 0.5


def _brute_objective_min(t, y, days, cps, enabled=(True, True, True), iters=20000):
    """A slow, independent optimiser: proximal gradient on theta alternated with
    the exact sigma step, used only to check the solver's optimum."""
    n = len(y)
    design = np.column_stack([t, np.ones(n), np.maximum(t[:, None] - cps[None, :], 0), fourier_terms(days, enabled)])
    s = len(cps)
    ridge = np.r_[[1 / 25, 1 / 25], np.zeros(s), np.full(34, 1 / 100)]
    theta = np.zeros(design.shape[1])
    sigma = 0.1
    for _ in range(40):
        lip = np.linalg.eigvalsh(design.T @ design / sigma ** 2 + np.diag(ridge)).max()
        step = 1 / lip
        z, tk, prev = theta.copy(), 1.0, theta.copy()
        for _ in range(iters // 40):
            grad = -design.T @ (y - design @ z) / sigma ** 2 + ridge * z
            x = z - step * grad
            x[2:2 + s] = np.sign(x[2:2 + s]) * np.maximum(np.abs(x[2:2 + s]) - step * 20, 0)
            tn = (1 + np.sqrt(1 + 4 * tk * tk)) / 2
            z = x + (tk - 1) / tn * (x - prev)
            prev, tk = x, tn
        theta = prev
        rss = float(np.sum((y - design @ theta) ** 2))
        sigma = np.sqrt((np.sqrt(n * n + 16 * rss) - n) / 8)
    return objective(y, design, theta, sigma, s)


def test_fit_with_a_real_trend_break_is_optimal():
    # Made-up series for the test: a level shift in slope two thirds of the way.
    rng = np.random.default_rng(7)
    n = 120
    days = 19000 + np.arange(n)
    t = np.arange(n) / (n - 1)
    y = 100 + 20 * t + 80 * np.maximum(t - 0.6, 0) + 5 * np.sin(2 * np.pi * days / 7) + rng.normal(0, 3, n)
    y = y / np.max(np.abs(y))
    cps = t[changepoint_rows(n)]
    # With the yearly cycle on, its terms can bend the curve instead of a break.
    fit = fit_series(t, y, days, cps)
    assert fit.objective <= _brute_objective_min(t, y, days, cps) + 1e-3
    # Without it, the break must come from the trend itself.
    weekly_only = (False, True, False)
    fit = fit_series(t, y, days, cps, weekly_only)
    assert np.abs(fit.delta).max() > 0.05
    assert fit.objective <= _brute_objective_min(t, y, days, cps, weekly_only) + 1e-3


def test_constant_and_zero_series_give_finite_fits():
    days = 19000 + np.arange(95)
    t = np.arange(95) / 94
    cps = t[changepoint_rows(95)]
    for y in (np.ones(95), np.zeros(95)):
        fit = fit_series(t, y, days, cps)
        assert np.isfinite(fit.objective) and np.isfinite(fit.k) and fit.sigma > 0


@pytest.mark.parametrize("name", ["A", "B"])
def test_jvm_scoring_matches_known_forecast(spark, name):
    from tidecast.plans.scoring import forecast_components, forecast_intervals, score_models

    g = KNOWN[name]
    _, _, _, cps, _ = _setup(g)
    model = spark.createDataFrame(
        [("r", 1, 1, dt.date.fromisoformat(g["start"]), 90.0, float(g["y_scale"]), g["k"], g["m"], g["sigma"],
          cps.tolist(), [0.0] * len(cps), g["beta"], 91, "ok")],
        "run_id string, store int, item int, start date, t_scale double, y_scale double, k double, m double, "
        "sigma_obs double, changepoints_t array<double>, delta array<double>, beta array<double>, n_obs int, "
        "status string")
    iv = forecast_intervals(model).orderBy("ds").collect()
    assert [round(r.yhat, 2) for r in iv] == pytest.approx(g["yhat"], abs=0.011)
    # No trend breaks: the interval is the noise term alone, constant in width.
    widths = {round(r.yhat_upper - r.yhat_lower, 9) for r in iv}
    assert len(widths) == 1
    comp = forecast_components(model).orderBy("ds").collect()
    for r in comp:
        assert r.yhat == pytest.approx(r.trend + r.yearly + r.weekly + r.daily)
        assert r.multiplicative_terms == 0.0
    scored = score_models(model).collect()
    assert len(scored) == 91 + 15
    plan = forecast_intervals(model)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_a_fit_takes_few_linear_solves(monkeypatch):
    # Made-up series for the test: two years with a weekly cycle and a trend break.
    n = 730
    days = 19000 + np.arange(n)
    t = np.arange(n) / (n - 1)
    y = 0.5 + 0.2 * t - 0.4 * np.maximum(t - 0.5, 0) + 0.1 * np.sin(2 * np.pi * days / 7) + np.random.default_rng(3).normal(0, 0.05, n)
    solves = []
    solve = solver._solve
    monkeypatch.setattr(solver, "_solve", lambda *system: solves.append(1) or solve(*system))
    fit_series(t, y, days, t[changepoint_rows(n)])
    assert len(solves) <= 20


def test_a_constant_series_is_fitted_to_the_optimum():
    n = 100
    t = np.arange(n) / (n - 1)
    fit = fit_series(t, np.ones(n), 19000 + np.arange(n), t[changepoint_rows(n)])
    # The offset and the four constant daily terms can share the value 1 at this cost of their priors.
    assert fit.objective <= n * np.log(solver.SIGMA_FLOOR) + 1 / (2 * (25 + 4 * 100)) + 1e-3
