"""Maximum a posteriori fit of the additive trend-and-seasonality model.

The model for one daily series (Taylor and Letham, "Forecasting at Scale",
The American Statistician 72(1), 2018), on scaled time ``t`` in [0, 1] and
scaled values ``y / y_scale``::

    g(t)  = k t + m + sum_j delta_j max(t - s_j, 0)
    yhat  = g(t) + X(d) . beta            X: Fourier terms of the day number d

with priors k, m ~ N(0, 5), delta_j ~ Laplace(0, 0.05), beta ~ N(0, 10) and a
half-normal(0, 0.5) prior on the noise scale sigma.  The negative log
posterior that :func:`fit_series` minimises is::

    n ln sigma + RSS / (2 sigma^2) + (k^2 + m^2) / 50
      + sum |delta| / 0.05 + sum beta^2 / 200 + 2 sigma^2

This module is the per-series helper that Spark runs inside
``mapInArrow``; it never sees more than one series at a time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# (period in days, Fourier order) of the yearly, weekly and daily cycles, in
# the order their sine/cosine pairs appear in the coefficient vector.
SEASONALITIES: tuple[tuple[float, int], ...] = ((365.25, 10), (7.0, 3), (1.0, 4))
N_SEASONAL_TERMS = 2 * sum(order for _, order in SEASONALITIES)

# Prior scales and the candidate-changepoint rule of the model.
GROWTH_PRIOR_SCALE = 5.0
CHANGEPOINT_PRIOR_SCALE = 0.05
SEASONALITY_PRIOR_SCALE = 10.0
SIGMA_PRIOR_SCALE = 0.5
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8

# Floor on sigma: a series the model fits exactly would otherwise drive the
# noise scale, and the objective, without bound towards zero.
SIGMA_FLOOR = 1e-6
EXACT = 1e-4  # below this noise scale a series counts as fitted exactly


def fourier_terms(days: np.ndarray, enabled: tuple[bool, bool, bool] = (True, True, True)) -> np.ndarray:
    """Sine/cosine terms for integer day numbers (days since 1970-01-01).

    The angle is reduced modulo the period before scaling, which is exact for
    whole days and makes the daily terms exactly 0 and 1.  Disabled cycles give
    zero columns so the coefficient layout stays fixed at 34 entries.
    """
    days = np.asarray(days, dtype=np.float64)
    cols = []
    for (period, order), on in zip(SEASONALITIES, enabled):
        for i in range(1, order + 1):
            if on:
                angle = 2.0 * np.pi * np.mod(i * days, period) / period
                cols.append(np.sin(angle))
                cols.append(np.cos(angle))
            else:
                cols.append(np.zeros_like(days))
                cols.append(np.zeros_like(days))
    return np.column_stack(cols) if cols else np.zeros((len(days), 0))


_CALENDAR: dict[tuple[int, tuple[bool, bool, bool]], np.ndarray] = {}  # terms of stretches of days, by stretch and cycles
STRETCH = 512


def calendar_terms(days: np.ndarray, enabled: tuple[bool, bool, bool] = (True, True, True)) -> np.ndarray:
    """:func:`fourier_terms` of whole days, computed once per process as all series share the calendar."""
    days = np.asarray(days, dtype=np.int64)
    stretches = range(int(days.min()) // STRETCH, int(days.max()) // STRETCH + 1)
    for stretch in stretches:
        if (stretch, enabled) not in _CALENDAR:
            _CALENDAR[stretch, enabled] = fourier_terms(np.arange(stretch * STRETCH, (stretch + 1) * STRETCH), enabled)
    return np.concatenate([_CALENDAR[stretch, enabled] for stretch in stretches])[days - stretches[0] * STRETCH]


def changepoint_rows(n: int, n_changepoints: int = N_CHANGEPOINTS, changepoint_range: float = CHANGEPOINT_RANGE) -> list[int]:
    """0-based rows of the candidate trend breaks for a series of ``n`` rows.

    ``h = floor(range * n)``, ``S = min(n_changepoints, h - 1)`` and break ``j``
    sits at row ``round(j (h - 1) / S)`` with halves to even, computed on
    integers so no floating-point error can move a half.
    """
    h = int(math.floor(changepoint_range * n))
    s = min(n_changepoints, h - 1)
    rows = []
    for j in range(1, s + 1):
        q, r = divmod(j * (h - 1), s)
        if 2 * r > s or (2 * r == s and q % 2 == 1):
            q += 1
        rows.append(q)
    return rows


@dataclass
class Fit:
    k: float
    m: float
    delta: np.ndarray
    beta: np.ndarray
    sigma: float
    objective: float


def objective(y: np.ndarray, design: np.ndarray, theta: np.ndarray, sigma: float, n_delta: int,
              changepoint_prior: float = CHANGEPOINT_PRIOR_SCALE) -> float:
    """Negative log posterior of scaled values ``y`` at ``theta``, ``sigma``."""
    n = len(y)
    resid = y - design @ theta
    k, m = theta[0], theta[1]
    delta = theta[2:2 + n_delta]
    beta = theta[2 + n_delta:]
    return float(
        n * math.log(sigma)
        + resid @ resid / (2.0 * sigma * sigma)
        + (k * k + m * m) / (2.0 * GROWTH_PRIOR_SCALE ** 2)
        + np.abs(delta).sum() / changepoint_prior
        + beta @ beta / (2.0 * SEASONALITY_PRIOR_SCALE ** 2)
        + sigma * sigma / (2.0 * SIGMA_PRIOR_SCALE ** 2)
    )


def _solve(h: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    try:
        return np.linalg.solve(h, rhs)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(h, rhs, rcond=None)[0]


def _sigma_update(rss: float, n: int) -> float:
    # Root of d/dsigma [n ln s + rss / (2 s^2) + s^2 / (2 * 0.25)] = 0.
    c = 1.0 / (SIGMA_PRIOR_SCALE ** 2)  # = 4 for the half-normal(0, 0.5) prior
    s2 = (math.sqrt(n * n + 4.0 * c * rss) - n) / (2.0 * c)
    return max(math.sqrt(max(s2, 0.0)), SIGMA_FLOOR)


def _fit_breaks(gram: np.ndarray, cross: np.ndarray, weight: float, delta: np.ndarray) -> np.ndarray:
    """Minimise ``d.gram.d / 2 - d.cross + weight sum |d|``, starting from ``delta``.

    With the signs of the non-zero breaks fixed this is one small linear system.  A break
    that would change its sign on the way to the solution stops at zero; when none does,
    the zero break with the steepest slope joins, until no slope exceeds ``weight``."""
    delta, signs = delta.copy(), np.sign(delta)
    for _ in range(20 * len(delta) + 1):
        free = np.flatnonzero(signs)
        if len(free):
            now, sign = delta[free], signs[free]
            best = _solve(gram[free][:, free], cross[free] - weight * sign)
            crossed = np.flatnonzero(best * sign < 0)
            if len(crossed):
                steps = now[crossed] / (now[crossed] - best[crossed])
                stopped = crossed[steps <= steps.min()]
                delta[free] = now + steps.min() * (best - now)
                delta[free[stopped]] = signs[free[stopped]] = 0.0
                continue
            delta[free] = best
        slope = cross - gram @ delta
        slope[free] = 0.0
        steepest = int(np.argmax(np.abs(slope)))
        if not abs(slope[steepest]) > weight * (1.0 + 1e-9):
            break
        signs[steepest] = np.sign(slope[steepest])
    return delta


def fit_series(t: np.ndarray, y: np.ndarray, days: np.ndarray, changepoints: np.ndarray,
               enabled: tuple[bool, bool, bool] = (True, True, True),
               rounds: int = 500, changepoint_prior: float = CHANGEPOINT_PRIOR_SCALE) -> Fit:
    """Fit one series: ``t`` scaled time, ``y`` scaled values, ``days`` whole day numbers.

    Each round solves for all coefficients at the present noise scale and then for the
    noise scale, both exactly, until it settles.  Growth, offset and seasonal terms have
    normal priors: in the eigenvectors of their Gram matrix, found once, they are solved
    by a division at any noise scale, which leaves a system of only the trend breaks.
    """
    t = np.asarray(t, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    n = len(y)
    cps = np.asarray(changepoints, dtype=np.float64)
    n_delta = len(cps)
    trend_breaks = np.maximum(t[:, None] - cps[None, :], 0.0)
    smooth = np.column_stack([t, np.ones(n), calendar_terms(days, enabled)])
    scale = np.full(smooth.shape[1], SEASONALITY_PRIOR_SCALE)
    scale[:2] = GROWTH_PRIOR_SCALE

    scaled = smooth * scale
    power, vectors = np.linalg.eigh(scaled.T @ scaled)
    power = np.maximum(power, 0.0)
    turned = scaled @ vectors
    cross, shared = turned.T @ y, turned.T @ trend_breaks
    break_gram, break_cross = trend_breaks.T @ trend_breaks, trend_breaks.T @ y
    yy = float(y @ y)

    sigma = 0.1
    delta = np.zeros(n_delta)
    for _ in range(rounds):
        variance = sigma * sigma
        if n_delta:
            weighted = shared.T / (power + variance)
            delta = _fit_breaks(break_gram - weighted @ shared, break_cross - weighted @ cross, variance / changepoint_prior, delta)
        rest = cross - shared @ delta
        coefs = rest / (power + variance)
        rss = yy - 2.0 * delta @ break_cross + delta @ break_gram @ delta - 2.0 * coefs @ rest + coefs * power @ coefs
        last, sigma = sigma, _sigma_update(max(rss, 0.0), n)
        if abs(sigma - last) <= 1e-9 * last:
            break

    theta = scale * (vectors @ coefs)
    if sigma < EXACT:  # the Gram matrices are too coarse for so small a noise: solve from the rows themselves
        rows = np.vstack([scaled, sigma * np.eye(len(scale))])
        known = np.vstack([np.column_stack([trend_breaks, y]), np.zeros((len(scale), n_delta + 1))])
        solved = np.linalg.lstsq(rows, known, rcond=None)[0]
        left = known - rows @ solved
        if n_delta:
            delta = _fit_breaks(left[:, :-1].T @ left[:, :-1], left[:, :-1].T @ left[:, -1], sigma * sigma / changepoint_prior, np.zeros(n_delta))
        theta = scale * (solved[:, -1] - solved[:, :-1] @ delta)
    theta[~smooth.any(axis=0)] = 0.0  # terms that are always zero, such as those of a cycle left out
    design = np.column_stack([smooth[:, :2], trend_breaks, smooth[:, 2:]])
    value = objective(y, design, np.concatenate([theta[:2], delta, theta[2:]]), sigma, n_delta, changepoint_prior)
    return Fit(k=float(theta[0]), m=float(theta[1]), delta=delta, beta=theta[2:], sigma=float(sigma), objective=value)


def predict(fit: Fit, t: np.ndarray, days: np.ndarray, changepoints: np.ndarray) -> np.ndarray:
    """Scaled forecast of a fitted model at scaled times ``t`` and day numbers ``days``."""
    breaks = np.maximum(t[:, None] - np.asarray(changepoints)[None, :], 0.0)
    return fit.k * t + fit.m + breaks @ fit.delta + fourier_terms(days) @ fit.beta
