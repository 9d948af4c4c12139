"""Per-group work that Spark runs in Python workers, one batch at a time.

Only NumPy, pandas, Arrow and the solver are used here, so the module can be shipped
to executors by value.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tidecast.model import solver

COEFFICIENTS = pa.list_(pa.float64())
RESULT_TYPES = {"start": pa.date32(), "t_scale": pa.float64(), "y_scale": pa.float64(), "k": pa.float64(), "m": pa.float64(),
                "sigma_obs": pa.float64(), "changepoints_t": COEFFICIENTS, "delta": COEFFICIENTS, "beta": COEFFICIENTS,
                "n_obs": pa.int32(), "objective": pa.float64(), "status": pa.string()}


def fit_points(days: np.ndarray, y: np.ndarray, enabled: tuple[bool, bool, bool], changepoint_prior: float) -> dict:
    """Fit the values ``y`` of one series at its day numbers; the filled columns of its coefficient row."""
    order = np.argsort(days, kind="stable")
    days, y = days[order].astype(np.int64), y[order]
    n = len(y)
    row = {"n_obs": n, "start": int(days[0])}
    try:
        t_scale = float(days[-1] - days[0])
        y_scale = float(np.max(np.abs(y)))
        y_scale = 1.0 if y_scale == 0.0 else y_scale
        row.update(t_scale=t_scale, y_scale=y_scale)
        if t_scale <= 0:
            raise ValueError("series spans a single day")
        t = (days - days[0]) / t_scale
        cps = t[solver.changepoint_rows(n)]
        fit = solver.fit_series(t, y / y_scale, days, cps, enabled, changepoint_prior=changepoint_prior)
        if not np.isfinite(fit.objective):
            raise ValueError("fit did not converge")
        row.update(k=fit.k, m=fit.m, sigma_obs=fit.sigma, changepoints_t=cps, delta=fit.delta, beta=fit.beta,
                   objective=fit.objective, status="ok")
    except Exception as exc:  # one failed series must not stop the others
        row.update(status=f"failed: {exc}")
    return row


def fit_batches(batches: Iterable[pa.RecordBatch], enabled: tuple[bool, bool, bool], columns: list[str]) -> Iterator[pa.RecordBatch]:
    """Fit the series of each row (keys, points: its days and values); one coefficient row each.

    A key named ``yearly`` or ``changepoint_prior`` is that option of the fit."""
    for batch in batches:
        points = batch.column("points")
        ends = np.cumsum(pc.list_value_length(points).to_numpy())
        dates, values = points.flatten().flatten()
        days = dates.cast(pa.date32()).cast(pa.int32()).to_numpy()
        y = values.cast(pa.float64()).to_numpy(zero_copy_only=False)
        yearly = batch.column("yearly").to_pylist() if "yearly" in columns else [enabled[0]] * len(batch)
        priors = batch.column("changepoint_prior").to_pylist() if "changepoint_prior" in columns else [solver.CHANGEPOINT_PRIOR_SCALE] * len(batch)
        rows = [fit_points(days[start:end], y[start:end], (cycle, *enabled[1:]), prior)
                for start, end, cycle, prior in zip(np.append(0, ends), ends, yearly, priors, strict=False)]
        yield pa.RecordBatch.from_arrays([pa.array([row.get(c) for row in rows], RESULT_TYPES[c]) if c in RESULT_TYPES else batch.column(c)
                                          for c in columns], names=columns)


def simulate_intervals(pdf: pd.DataFrame, draws: int, lower_q: float, upper_q: float) -> pd.DataFrame:
    """Quantiles of simulated forecasts for a batch of models (one row each).

    For each model: future slope changes arrive as a Poisson process at rate S
    per unit of scaled time over (1, t_max], with Laplace(0, mean |delta|) sizes;
    a normal noise term with the model's sigma is added.  The generator is
    seeded from the model key so a retried task draws the same numbers."""
    out = []
    for r in pdf.itertuples(index=False):
        seed = zlib.crc32(f"{r.run_id}|{int(r.store)}|{int(r.item)}".encode())
        rng = np.random.default_rng(seed)
        t = np.asarray(r.t, dtype=np.float64)
        base = np.asarray(r.yhat_scaled, dtype=np.float64)
        cps = np.asarray(r.changepoints_t if r.changepoints_t is not None else [], dtype=np.float64)
        delta = np.asarray(r.delta if r.delta is not None else [], dtype=np.float64)
        s = len(cps)
        b = float(np.mean(np.abs(delta))) if s else 0.0
        t_max = float(t.max())
        dev = np.zeros((draws, len(t)))
        if s and t_max > 1.0:
            counts = rng.poisson(s * (t_max - 1.0), size=draws)
            total = int(counts.sum())
            owner = np.repeat(np.arange(draws), counts)
            when = 1.0 + rng.random(total) * (t_max - 1.0)
            size = rng.laplace(0.0, b, size=total)
            for i, ti in enumerate(t):
                contrib = size * np.maximum(ti - when, 0.0)
                dev[:, i] = np.bincount(owner, weights=contrib, minlength=draws)
        noise = rng.normal(0.0, float(r.sigma_obs), size=(draws, len(t)))
        sims = float(r.y_scale) * (base[None, :] + dev + noise)
        lo = np.quantile(sims, lower_q, axis=0)
        hi = np.quantile(sims, upper_q, axis=0)
        for i in range(len(t)):
            out.append((r.run_id, int(r.store), int(r.item), r.forecast_date[i], float(r.y_scale) * base[i], lo[i], hi[i]))
    return pd.DataFrame(out, columns=["run_id", "store", "item", "forecast_date", "yhat", "yhat_lower", "yhat_upper"])
