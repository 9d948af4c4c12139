"""Backtests: hold out each series' last days, fit on the rest, score the
held-out days and compare with what was sold.

The hold-out split is a window over one row per series and day; the fit is the
same grouped fit as training; scoring of the held-out dates joins the test rows
to their series' model (one model row per series) and evaluates it in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.model_terms import floor_at_zero, interval_half_width, score_columns
from tidecast.operators import sales as S
from tidecast.plans.modeling import fit_models

HOLDOUT_DAYS = 15


def split_holdout(series: DataFrame, horizon: int = HOLDOUT_DAYS) -> tuple[DataFrame, DataFrame]:
    """(train, test): the last ``horizon`` distinct dates of each series are the test rows."""
    w = Window.partitionBy("store", "item").orderBy(F.col("ds").desc())
    marked = series.withColumn("_from_end", F.row_number().over(w))
    train = marked.where(F.col("_from_end") > horizon).drop("_from_end")
    test = marked.where(F.col("_from_end") <= horizon).drop("_from_end")
    return train, test


def holdout_forecasts(raw_sales: DataFrame, horizon: int = HOLDOUT_DAYS, min_rows: int = S.MIN_ROWS,
                      yearly: bool = True, weekly: bool = True, daily: bool = True) -> DataFrame:
    """Test rows of every eligible series with the forecast of a model fitted on
    the series' other rows: store, item, ds, y, yhat, yhat_lower, yhat_upper
    (all floored at 0), plus ``n_train``.  The seasonal cycles can be switched
    off; a yearly cycle fitted to less than a year of history extrapolates
    poorly."""
    series = S.training_series(S.conform_sales(raw_sales), min_rows)
    train, test = split_holdout(series, horizon)
    models = fit_models(train, yearly, weekly, daily).where(F.col("status") == "ok")
    joined = test.join(models, ["store", "item"], "inner")
    sc = score_columns(F.col("ds"))
    half = interval_half_width(sc["t"])
    return joined.select(
        "store", "item", "ds", "y", F.col("n_obs").cast("bigint").alias("n_train"),
        floor_at_zero(sc["yhat"]).alias("yhat"),
        floor_at_zero(sc["yhat"] - half).alias("yhat_lower"),
        floor_at_zero(sc["yhat"] + half).alias("yhat_upper"),
    )


def forecast_backtest(raw_sales: DataFrame, horizon: int = HOLDOUT_DAYS, min_rows: int = S.MIN_ROWS,
                      yearly: bool = True, weekly: bool = True, daily: bool = True) -> DataFrame:
    """Per eligible series: training and test row counts, MAE and MSE of the held-out days.

    A series without enough dates to fit a model, or whose fit failed, has null errors."""
    dates = S.training_series(S.conform_sales(raw_sales), min_rows).groupBy("store", "item").agg(F.count(F.lit(1)).alias("n"))
    rows = holdout_forecasts(raw_sales, horizon, min_rows, yearly, weekly, daily)
    err = F.col("y") - F.col("yhat")
    errors = rows.groupBy("store", "item").agg(F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"))
    n_test = F.least(F.col("n"), F.lit(horizon)).cast("bigint")
    return dates.join(errors, ["store", "item"], "left").select(
        "store", "item", (F.col("n") - n_test).alias("n_train"), n_test.alias("n_test"), "mae", "mse")


def interval_coverage_backtest(raw_sales: DataFrame, horizon: int = HOLDOUT_DAYS, min_rows: int = S.MIN_ROWS,
                               yearly: bool = True, weekly: bool = True, daily: bool = True) -> DataFrame:
    """Per series, and pooled over all series (store and item null): held-out
    rows, rows inside the 95% bounds, their share and the mean interval width.

    Both levels come from one grouping-sets aggregation, so the fit is planned
    once."""
    rows = holdout_forecasts(raw_sales, horizon, min_rows, yearly, weekly, daily)
    inside = F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper")).cast("bigint")
    agg = rows.groupingSets([["store", "item"], []], "store", "item").agg(
        F.count(F.lit(1)).alias("n_test"), F.sum(inside).alias("covered"),
        F.avg(F.col("yhat_upper") - F.col("yhat_lower")).alias("mean_width"))
    return agg.select("store", "item", "n_test", "covered",
                      F.try_divide(F.col("covered").cast("double"), F.col("n_test").cast("double")).alias("coverage"),
                      "mean_width")
