"""Column expressions that evaluate fitted models inside the JVM.

Scoring a model row for a date needs no Python: the trend is a fold over the
changepoint arrays and the seasonal part is 34 fixed sine/cosine terms dotted
with the coefficient array.  Keeping this in Column expressions keeps scoring
inside whole-stage code generation and off the Python workers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidecast.model.solver import SEASONALITIES

# z-score of a central 95% normal interval.
Z_95 = 1.959964


def seasonal_terms(day_col: Column) -> list[Column]:
    """The 34 terms sin, cos(2 pi i d / P) interleaved, for (P, N) = (365.25, 10),
    (7, 3), (1, 4); ``d`` is days since 1970-01-01.  The angle is reduced modulo
    the period first, which is exact for whole days."""
    d = day_col.cast("double")
    terms = []
    for period, order in SEASONALITIES:
        for i in range(1, order + 1):
            angle = F.lit(2.0 * math.pi) * F.pmod(F.lit(float(i)) * d, F.lit(float(period))) / F.lit(float(period))
            terms.append(F.sin(angle))
            terms.append(F.cos(angle))
    return terms


def seasonal_slices() -> dict[str, tuple[int, int]]:
    """Positions [lo, hi) of each cycle's terms in the coefficient array."""
    out, lo = {}, 0
    for name, (_, order) in zip(("yearly", "weekly", "daily"), SEASONALITIES):
        out[name] = (lo, lo + 2 * order)
        lo += 2 * order
    return out


def seasonal_part(beta: Column, day_col: Column, lo: int = 0, hi: int | None = None) -> Column:
    """Dot product of terms [lo, hi) with the same slice of ``beta``; null when a
    coefficient is missing, since the forecast cannot be computed then."""
    terms = seasonal_terms(day_col)
    hi = len(terms) if hi is None else hi
    total = F.lit(0.0)
    for i in range(lo, hi):
        total = total + F.get(beta, i) * terms[i]
    return total


def scaled_time(ds: Column, start: Column, t_scale: Column) -> Column:
    return F.try_divide(F.datediff(ds, start).cast("double"), t_scale)


def trend(t: Column, k: Column, m: Column, delta: Column, changepoints: Column) -> Column:
    """Piecewise-linear trend k t + m + sum_j delta_j max(t - s_j, 0), scaled units."""
    breaks = F.aggregate(
        F.zip_with(delta, changepoints, lambda d, s: F.coalesce(d * F.greatest(t - s, F.lit(0.0)), F.lit(0.0))),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return k * t + m + F.coalesce(breaks, F.lit(0.0))


def mean_abs(arr: Column) -> Column:
    """Mean absolute value of an array; 0 for an empty or null array."""
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + F.coalesce(F.abs(x), F.lit(0.0)))
    return F.coalesce(F.try_divide(total, F.size(arr).cast("double")), F.lit(0.0))


def trend_variance(t: Column, changepoints: Column, delta: Column) -> Column:
    """Variance of future trend changes in scaled units: breaks arrive at rate S
    per unit time with Laplace(0, b) sizes, b = mean |delta|, which gives
    (2/3) S b^2 max(t - 1, 0)^3."""
    s = F.coalesce(F.size(changepoints), F.lit(0)).cast("double")
    b = mean_abs(delta)
    ahead = F.greatest(t - F.lit(1.0), F.lit(0.0))
    return F.lit(2.0 / 3.0) * s * b * b * ahead * ahead * ahead


def score_columns(ds: Column, model_prefix: str = "") -> dict[str, Column]:
    """Raw forecast, trend and cycle parts of a model row for date ``ds``.

    Expects the model's columns (start, t_scale, y_scale, k, m, sigma_obs,
    changepoints_t, delta, beta) to be in scope.
    """
    c = lambda name: F.col(model_prefix + name)
    t = scaled_time(ds, c("start"), c("t_scale"))
    d = F.unix_date(ds)
    g = trend(t, c("k"), c("m"), c("delta"), c("changepoints_t"))
    y_scale = c("y_scale")
    return {
        "t": t,
        "trend": y_scale * g,
        "seasonal": y_scale * seasonal_part(c("beta"), d),
        "yhat": y_scale * (g + seasonal_part(c("beta"), d)),
    }


def interval_half_width(t: Column, model_prefix: str = "", z: float = Z_95) -> Column:
    """z y_scale sqrt(sigma^2 + trend variance): half the width of the forecast interval."""
    c = lambda name: F.col(model_prefix + name)
    var = c("sigma_obs") * c("sigma_obs") + trend_variance(t, c("changepoints_t"), c("delta"))
    return F.lit(z) * c("y_scale") * F.sqrt(var)


def floor_at_zero(col: Column) -> Column:
    """max(value, 0) with NaN read as 0 (Spark's ``greatest`` would keep NaN);
    a null stays null."""
    return F.when(col.isNotNull(), F.greatest(F.nanvl(col, F.lit(0.0)), F.lit(0.0)))
