"""Operators over the daily sales panel keyed by (store, item).

The panel arrives dirty: repeated rows, keys read twice with different values,
nulls and a time of day on some dates.  These operators conform it, profile it,
gate series on history length and shape series for the model.  Every grouping
is on the series key (plus date), and each reduces rows before the shuffle
(partial aggregation), so a series with a huge share of the rows still sends
at most one row per day and map task across the network.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.functions.dates import date_of, midnight_utc
from tidecast.session import compute_partitions

KEYS = ("store", "item")
MIN_ROWS = 90
HISTORY_DAYS = 90


def conform_sales(raw: DataFrame) -> DataFrame:
    """Sales rows with ``date`` as its UTC calendar date and the declared types.

    Repeated rows, repeated keys and nulls are all kept."""
    return raw.select(
        date_of(raw, "date").alias("date"),
        F.col("store").cast("int").alias("store"),
        F.col("item").cast("int").alias("item"),
        F.col("sales").cast("bigint").alias("sales"),
    )


def with_processing_time(sales: DataFrame, at: Column | None = None) -> DataFrame:
    """Add ``processing_timestamp``: one value for every row of the run."""
    return sales.withColumn("processing_timestamp", at if at is not None else F.current_timestamp())


def latest_date(sales: DataFrame) -> Column:
    """The latest conformed date, as a scalar subquery (no driver round trip)."""
    return sales.select(F.max("date")).scalar()


def history_window(sales: DataFrame, end_date: Column | str | None = None, days: int = HISTORY_DAYS) -> DataFrame:
    """Rows dated within [end_date - days, end_date], both ends included.

    ``end_date`` defaults to the latest date in ``sales``."""
    end = latest_date(sales) if end_date is None else (F.to_date(F.lit(end_date)) if isinstance(end_date, str) else end_date)
    return sales.where(F.col("date").between(F.date_sub(end, days), end))


def recent_sales(raw_sales: DataFrame, end_date: dt.date | str | None = None, days: int = HISTORY_DAYS) -> DataFrame:
    """:func:`history_window` of raw rows, conformed.

    The window is also stated as bounds of the raw time column.  They are fixed before
    the read is planned (without an end date by a first look at the time column alone),
    so they reach the scan, and files and row groups outside the window are not read."""
    if end_date is None:
        end_date = conform_sales(raw_sales).agg(F.max("date")).first()[0]
    end = F.lit(end_date).cast("date")
    if isinstance(raw_sales.schema["date"].dataType, T.TimestampType):
        raw_sales = raw_sales.where((F.col("date") >= midnight_utc(F.date_sub(end, days)))
                                    & (F.col("date") < midnight_utc(F.date_add(end, 1))))
    return history_window(conform_sales(raw_sales), end, days)


def usable(sales: DataFrame, keys=KEYS) -> DataFrame:
    """Rows a model can use: series keys, sales (and the date) all present."""
    cond = F.col("sales").isNotNull() & F.col("date").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return sales.where(cond)


def quarantine_reason() -> Column:
    return (F.when(F.col("store").isNull(), F.lit("null store"))
            .when(F.col("item").isNull(), F.lit("null item"))
            .when(F.col("sales").isNull(), F.lit("null sales")))


def quarantine_sales_rows(sales: DataFrame) -> DataFrame:
    """Rows a model cannot use, each with the first reason that applies."""
    return (sales.withColumn("reason", quarantine_reason())
            .where(F.col("reason").isNotNull())
            .select("date", "store", "item", "sales", "reason"))


def dedupe_series(sales: DataFrame) -> DataFrame:
    """One reading per (store, item, date): the smallest non-null sales, and how
    many readings the key had.  Readings are never added together."""
    return (sales.where(F.col("store").isNotNull() & F.col("item").isNotNull())
            .groupBy("store", "item", "date")
            .agg(F.min("sales").alias("sales"), F.count(F.lit(1)).alias("readings")))


def _daily_usable(sales: DataFrame, keys=KEYS) -> DataFrame:
    # Per usable (series, date): smallest sales and the number of rows.
    return (usable(sales, keys).groupBy(*keys, "date")
            .agg(F.min("sales").alias("y"), F.count(F.lit(1)).alias("rows")))


def actual_sales(raw_sales: DataFrame) -> DataFrame:
    """What was sold per (store, item, date): the smallest non-null reading."""
    return _daily_usable(conform_sales(raw_sales)).select(*KEYS, "date", F.col("y").alias("sales"))


def training_series(sales: DataFrame, min_rows: int = MIN_ROWS, with_count: bool = False, keys=KEYS,
                    spread: bool = True) -> DataFrame:
    """Eligible series as (store, item, ds, y), one row per distinct date.

    A series is eligible with at least ``min_rows`` usable rows counted before
    de-duplication; ``y`` is the smallest sales of the date.  The row count is a
    window sum over the already de-duplicated days, so the later grouped fit
    reuses this window's partitioning on (store, item) and no extra shuffle or
    join is needed.  ``keys`` names the series key columns (any types).  Without ``spread``
    ``sales`` must be partitioned by them already and stays as it is."""
    keys = list(keys)
    daily = _daily_usable(sales, keys)
    # One exchange on the series key serves both the window and the grouped fit
    # downstream; its partition count is fixed so the fit is spread over all cores.
    if spread:
        daily = daily.repartition(compute_partitions(sales.sparkSession), *keys)
    w = Window.partitionBy(*keys)
    out = (daily.withColumn("record_count", F.sum("rows").over(w))
           .where(F.col("record_count") >= min_rows)
           .select(*keys, F.col("date").alias("ds"), "y", *(["record_count"] if with_count else [])))
    return out


def eligible_series(sales: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Series with at least ``min_rows`` usable rows; repeated dates count each time."""
    return (usable(sales).groupBy("store", "item").agg(F.count(F.lit(1)).alias("record_count"))
            .where(F.col("record_count") >= min_rows))


def series_coverage(sales: DataFrame, min_span: int = MIN_ROWS) -> DataFrame:
    """Per series: rows (repeats and null sales included), first and last date,
    span in days and whether the span reaches ``min_span`` days."""
    return (sales.where(F.col("store").isNotNull() & F.col("item").isNotNull())
            .groupBy("store", "item")
            .agg(F.count(F.lit(1)).alias("record_count"),
                 F.min("date").alias("start_date"), F.max("date").alias("end_date"))
            .withColumn("days_of_data", F.datediff("end_date", "start_date") + 1)
            .withColumn("sufficient", F.col("days_of_data") >= min_span))


def limit_scope(sales: DataFrame, max_store: int = 5, max_item: int = 15) -> DataFrame:
    """Rows of the reporting scope: store <= ``max_store`` and item <= ``max_item``
    (a null store or item is never in scope)."""
    return sales.where((F.col("store") <= max_store) & (F.col("item") <= max_item))


def readiness_summary(sales: DataFrame, max_store: int = 5, max_item: int = 15, min_span: int = MIN_ROWS) -> DataFrame:
    """Share of in-scope series (store <= max_store, item <= max_item) whose span
    reaches ``min_span`` days; one row."""
    scoped = limit_scope(sales, max_store, max_item)
    cov = series_coverage(scoped, min_span)
    return cov.agg(
        F.count(F.lit(1)).alias("series_in_scope"),
        F.count_if("sufficient").alias("sufficient_series"),
    ).withColumn("ready_share", F.try_divide(F.col("sufficient_series").cast("double"), F.col("series_in_scope").cast("double")))


def list_series(sales: DataFrame) -> DataFrame:
    """Distinct (store, item) pairs; a null is a value of its own."""
    return sales.select("store", "item").distinct()


def zero_filled_sales_series(sales: DataFrame) -> DataFrame:
    """Each usable series densified to one row per calendar day between its first
    and last date; added days carry 0 sales and ``filled`` true.

    The calendar of each series is generated next to a map of its own days (at
    most one entry per day), so the dense calendar is never shuffled."""
    from tidecast.operators.orders import densify
    daily = _daily_usable(sales).select("store", "item", "date", F.col("y").alias("sales"))
    return densify(daily, ["store", "item"], "sales")


def first_eligible_series(sales: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Training rows of the eligible series with the smallest store, then item.

    The choice is a scalar subquery over one row per eligible series; its rows
    are then selected by an equality filter on both keys."""
    series = training_series(sales, min_rows)
    firsts = series.select(F.min(F.struct("store", "item")).alias("first"))
    first = firsts.scalar()
    return series.where((F.col("store") == first["store"]) & (F.col("item") == first["item"]))


def training_examples(sales: DataFrame, min_rows: int = MIN_ROWS, rows: int = 5) -> DataFrame:
    """The ``rows`` earliest training rows of every eligible series."""
    series = training_series(sales, min_rows)
    w = Window.partitionBy("store", "item").orderBy("ds")
    return series.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= rows).drop("rn")


def scale_series(series: DataFrame) -> DataFrame:
    """Time of each series onto [0, 1] and units divided by their largest magnitude."""
    w = Window.partitionBy("store", "item")
    lo, hi = F.min("ds").over(w), F.max("ds").over(w)
    span = F.datediff(hi, lo).cast("double")
    y_scale = F.max(F.abs(F.col("y"))).over(w).cast("double")
    y_scale = F.when(y_scale == 0, F.lit(1.0)).otherwise(y_scale)
    return (series.withColumn("t", F.when(span == 0, F.lit(0.0)).otherwise(F.try_divide(F.datediff("ds", lo).cast("double"), span)))
            .withColumn("y_scale", y_scale)
            .withColumn("y_scaled", F.col("y") / F.col("y_scale")))


def changepoint_grid(series: DataFrame, n_changepoints: int = 25, changepoint_range: float = 0.8) -> DataFrame:
    """Candidate trend breaks of every series: for n rows, h = floor(0.8 n),
    S = min(25, h - 1) and break j = 1..S at 0-based row round(j (h - 1) / S),
    halves to even."""
    w = Window.partitionBy("store", "item")
    rows = (series.withColumn("row_index", (F.row_number().over(w.orderBy("ds")) - 1).cast("int"))
            .withColumn("n", F.count(F.lit(1)).over(w))
            .withColumn("lo", F.min("ds").over(w))
            .withColumn("hi", F.max("ds").over(w)))
    h = F.floor(F.col("n") * F.lit(changepoint_range))
    s = F.least(F.lit(n_changepoints), h - 1)
    per_series = (rows.where(F.col("row_index") == 0)
                  .select("store", "item", h.cast("int").alias("h"), s.cast("int").alias("s"))
                  .where(F.col("s") >= 1))
    grid = per_series.select("store", "item", "h", "s", F.explode(F.sequence(F.lit(1), F.col("s"))).alias("j"))
    grid = grid.withColumn("row_index", F.bround(F.col("j") * (F.col("h") - 1) / F.col("s"), 0).cast("int"))
    picked = grid.join(rows, ["store", "item", "row_index"], "inner")
    return picked.select(
        "store", "item", F.col("j").cast("int").alias("j"), "row_index", "ds",
        F.try_divide(F.datediff("ds", "lo").cast("double"), F.datediff("hi", "lo").cast("double")).alias("t"),
    )
