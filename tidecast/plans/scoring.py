"""Scoring saved models: dates to forecast, point forecasts, parts and bounds.

Models are rows.  Each model row is exploded into the dates it must cover and
scored with Column expressions, so scoring is a narrow, shuffle-free stage that
runs in generated JVM code; only the simulated intervals use Python, one Arrow
batch of model rows at a time.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.model import batch
from tidecast.operators.sales import actual_sales
from tidecast.session import compute_partitions
from tidecast.functions.model_terms import (
    Z_95, floor_at_zero, interval_half_width, scaled_time, score_columns, seasonal_part, seasonal_slices, trend,
    trend_variance,
)

cloudpickle.register_pickle_by_value(batch)

HORIZON = 15
MODEL_KEY = ("run_id", "store", "item")
SAVED_COLUMNS = ["run_id", "store", "item", "start", "t_scale", "y_scale", "k", "m", "sigma_obs",
                 "changepoints_t", "delta", "beta", "n_obs", "status", "saved_at"]


def last_training_day(start: Column | None = None, t_scale: Column | None = None) -> Column:
    start = F.col("start") if start is None else start
    t_scale = F.col("t_scale") if t_scale is None else t_scale
    return F.date_add(start, t_scale.cast("int"))


def latest_saves(saved: DataFrame, keys=MODEL_KEY) -> DataFrame:
    """One row per model key: the one saved last, when a restarted run saved it twice.

    A ``max_by`` aggregate keeps partial aggregation, so duplicates collapse on
    the map side before the shuffle."""
    cols = [c for c in saved.columns if c not in keys]
    latest = saved.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("saved_at")).alias("m"))
    return latest.select(*keys, *[F.col(f"m.{c}").alias(c) for c in cols])


def usable_models(saved: DataFrame) -> DataFrame:
    """Models that can be scored: of the saves with status 'ok' the latest per (run_id, store, item).

    A failed later attempt does not hide a usable model."""
    return latest_saves(saved.where(F.col("status") == "ok"))


def newest_run(saved: DataFrame) -> Column:
    """The run holding the greatest saved_at, as a scalar subquery."""
    return saved.select(F.max_by("run_id", "saved_at")).scalar()


def load_latest_models(saved: DataFrame, run_id: str | None = None) -> DataFrame:
    """The models of one run (default: the newest), one row per series, failed
    fits included; parameters text left out."""
    run = F.lit(run_id) if run_id is not None else newest_run(saved)
    return latest_saves(saved.where(F.col("run_id") == run)).select(*SAVED_COLUMNS)


def future_dates(models: DataFrame, horizon: int = HORIZON, include_history: bool = False,
                 keys=MODEL_KEY) -> DataFrame:
    """Dates each model must forecast: L + 1 .. L + horizon after its last training
    day L, and start .. L as well with ``include_history``; h = ds - L."""
    last = last_training_day()
    first = F.col("start") if include_history else F.date_add(last, 1)
    out = models.select(*keys, F.explode(F.sequence(first, F.date_add(last, horizon))).alias("ds"), last.alias("_last"))
    return out.select(*keys, "ds", F.datediff("ds", "_last").cast("int").alias("h"))


def _with_dates(models: DataFrame, first: Column, last: Column, name: str = "ds") -> DataFrame:
    return models.withColumn(name, F.explode(F.sequence(first, last)))


def score_models(models: DataFrame, horizon: int = HORIZON, keys=MODEL_KEY) -> DataFrame:
    """Point forecast of every model from its first training day to L + horizon, unclamped."""
    rows = _with_dates(models, F.col("start"), F.date_add(last_training_day(), horizon))
    return rows.select(*keys, "ds", score_columns(F.col("ds"))["yhat"].alias("yhat"))


def forecast_intervals(models: DataFrame, horizon: int = HORIZON, keys=MODEL_KEY, date_name: str = "ds",
                       z: float = Z_95) -> DataFrame:
    """yhat with closed-form bounds yhat -/+ z y_scale sqrt(sigma^2 + trend variance)
    for the ``horizon`` days after training; not floored."""
    last = last_training_day()
    rows = _with_dates(models, F.date_add(last, 1), F.date_add(last, horizon), date_name)
    sc = score_columns(F.col(date_name))
    half = interval_half_width(sc["t"], z=z)
    return (rows.select(*keys, date_name, sc["yhat"].alias("yhat"), half.alias("_half"))
            .select(*keys, date_name, "yhat",
                    (F.col("yhat") - F.col("_half")).alias("yhat_lower"),
                    (F.col("yhat") + F.col("_half")).alias("yhat_upper")))


def forecast_components(models: DataFrame, horizon: int = HORIZON, keys=MODEL_KEY, z: float = Z_95) -> DataFrame:
    """Trend (with bounds from the trend variance alone) and the yearly, weekly and
    daily parts of each model's forecast for the ``horizon`` days after training."""
    last = last_training_day()
    rows = _with_dates(models, F.date_add(last, 1), F.date_add(last, horizon))
    t = scaled_time(F.col("ds"), F.col("start"), F.col("t_scale"))
    d = F.unix_date("ds")
    g = trend(t, F.col("k"), F.col("m"), F.col("delta"), F.col("changepoints_t"))
    sl = seasonal_slices()
    parts = {name: F.col("y_scale") * seasonal_part(F.col("beta"), d, lo, hi) for name, (lo, hi) in sl.items()}
    half = F.lit(z) * F.col("y_scale") * F.sqrt(trend_variance(t, F.col("changepoints_t"), F.col("delta")))
    out = rows.select(*keys, "ds", (F.col("y_scale") * g).alias("trend"), half.alias("_half"),
                      *[c.alias(n) for n, c in parts.items()])
    return out.select(
        *keys, "ds", "trend",
        (F.col("trend") - F.col("_half")).alias("trend_lower"),
        (F.col("trend") + F.col("_half")).alias("trend_upper"),
        "yearly", "weekly", "daily",
        (F.col("yearly") + F.col("weekly") + F.col("daily")).alias("additive_terms"),
        F.lit(0.0).alias("multiplicative_terms"),
        (F.col("trend") + F.col("yearly") + F.col("weekly") + F.col("daily")).alias("yhat"),
    )


SIMULATION_DRAWS = 10_000


SAMPLED_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("store", T.IntegerType()),
    T.StructField("item", T.IntegerType()), T.StructField("forecast_date", T.DateType()),
    T.StructField("yhat", T.DoubleType()), T.StructField("yhat_lower", T.DoubleType()),
    T.StructField("yhat_upper", T.DoubleType()),
])


def sampled_forecast_intervals(models: DataFrame, horizon: int = HORIZON, draws: int = SIMULATION_DRAWS,
                               width: float = 0.95) -> DataFrame:
    """Bounds from simulating future trend changes and noise, per model.

    The exact point forecast is computed in the JVM and handed over with the
    model's arrays (one row per model, the dates as an array); ``mapInPandas``
    then simulates each model in place, so no shuffle happens and each task holds one Arrow batch of models."""
    last = last_training_day()
    dates = F.sequence(F.date_add(last, 1), F.date_add(last, horizon))

    def point(d):
        sc = score_columns(d)
        return F.struct(d.alias("forecast_date"), sc["t"].alias("t"), (sc["yhat"] / F.col("y_scale")).alias("yhat_scaled"))

    per_model = (models.select("run_id", "store", "item", "y_scale", "sigma_obs", "changepoints_t", "delta",
                               F.transform(dates, point).alias("path"))
                 .select("run_id", "store", "item", "y_scale", "sigma_obs", "changepoints_t", "delta",
                         F.col("path.forecast_date").alias("forecast_date"), F.col("path.t").alias("t"),
                         F.col("path.yhat_scaled").alias("yhat_scaled")))
    # Model rows are few bytes but costly to simulate: spread them over a fixed
    # number of partitions so adaptive execution cannot merge them onto one core.
    per_model = per_model.repartition(compute_partitions(models.sparkSession), "run_id", "store", "item")
    lo_q, hi_q = (1 - width) / 2, 1 - (1 - width) / 2

    def simulate(batches):
        for pdf in batches:
            yield batch.simulate_intervals(pdf, draws, lo_q, hi_q)

    return per_model.mapInPandas(simulate, schema=SAMPLED_SCHEMA)


EXAMPLE_ROWS = 5


def model_records(saved: DataFrame, raw_sales: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """The registry record of every saved model, failed fits included: status, parameters,
    its first five training rows, and its errors on the training days and on the
    ``horizon`` days after them.

    Errors compare what was sold with the point forecast floored at 0; they are null for a
    failed fit, missing coefficients or a period without sales."""
    models = latest_saves(saved)
    last = last_training_day()
    sold = actual_sales(raw_sales).select("store", "item", F.col("date").alias("ds"), F.col("sales").alias("y"))
    days = models.join(sold.withColumnsRenamed({"store": "_store", "item": "_item"}),
                       (F.col("store") == F.col("_store")) & (F.col("item") == F.col("_item"))
                       & F.col("ds").between(F.col("start"), F.date_add(last, horizon)), "left")
    usable = F.col("status") == "ok"
    for name in ("k", "m", "changepoints_t", "delta", "beta"):
        usable = usable & F.col(name).isNotNull()
    error = F.when(usable, F.col("y") - floor_at_zero(score_columns(F.col("ds"))["yhat"]))
    rows = days.select(*MODEL_KEY, "status", "params_json", "ds", "y", (F.col("ds") <= last).alias("_train"),
                       error.alias("_error"))

    def period(name: str, inside: Column) -> list[Column]:
        e = F.when(inside, F.col("_error"))
        return [F.count_if(inside).alias(f"n_{name}"), F.avg(F.abs(e)).alias(f"mae_{name}"), F.avg(e * e).alias(f"mse_{name}")]

    first_rows = F.slice(F.array_sort(F.collect_list(F.when(F.col("_train"), F.struct("ds", "y")))), 1, EXAMPLE_ROWS)
    return rows.groupBy(*MODEL_KEY).agg(
        F.first("status").alias("status"), F.first("params_json").alias("params_json"), first_rows.alias("input_example"),
        *period("train", F.col("_train")), *period("test", ~F.col("_train")))
