"""Demand features and point-in-time feature lookup.

Features are computed from daily demand with calendar-day windows that end the
day before the row, so no feature sees its own day.  Every window is
partitioned by a series key over rows already reduced to one per day, which
bounds a partition by the length of history rather than by order volume.

The as-of lookup (:func:`features_as_of`) matches each entity row to the latest
feature row of the same key at or before its time and at most ``ttl_days`` old,
without a range join and without a window over a whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.dates import date_of, is_weekend, midnight_utc, weekday0
from tidecast.operators.orders import SERIES, daily_item_sales, daily_revenue
from tidecast.schemas import FEATURE_NAMES
from tidecast.session import cut_lineage, row_partitions

FEATURE_TTL_DAYS = 365


def _day_window(keys, lo: int, hi: int):
    return Window.partitionBy(*keys).orderBy(F.unix_date("date")).rangeBetween(lo, hi)


def add_demand_lags(daily: DataFrame, keys=SERIES) -> DataFrame:
    """Units of the same series 1 and 7 calendar days earlier (null when absent)."""
    return (daily.withColumn("demand_lag_1", F.max("units").over(_day_window(keys, -1, -1)).cast("double"))
            .withColumn("demand_lag_7", F.max("units").over(_day_window(keys, -7, -7)).cast("double")))


def add_demand_rolling(daily: DataFrame, keys=SERIES) -> DataFrame:
    """Mean and sample standard deviation of units over the previous 7 calendar
    days, excluding the day itself; missing days are not zeros."""
    w = _day_window(keys, -7, -1)
    return (daily.withColumn("demand_rolling_mean_7", F.avg("units").over(w))
            .withColumn("demand_rolling_std_7", F.stddev_samp("units").over(w)))


def demand_lags(orders: DataFrame, items: DataFrame) -> DataFrame:
    daily = daily_item_sales(orders, items)
    return add_demand_lags(daily).select("restaurant_id", "item_id", "date", "units", "demand_lag_1", "demand_lag_7")


def demand_rolling_stats(orders: DataFrame, items: DataFrame) -> DataFrame:
    daily = daily_item_sales(orders, items)
    return add_demand_rolling(daily).select("restaurant_id", "item_id", "date", "demand_rolling_mean_7",
                                            "demand_rolling_std_7")


def _running_prior_mean(df: DataFrame, key: str, total: str, count: str, name: str) -> DataFrame:
    # Mean over all strictly earlier days of the key (one row per key and day).
    w = Window.partitionBy(key).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(name, F.try_divide(F.sum(total).over(w), F.sum(count).over(w).cast("double")))


def item_avg_quantity_from_daily(daily: DataFrame) -> DataFrame:
    """Per item and day: mean daily units across restaurants over earlier days.

    Daily rows are first summed to one row per item and day (sum and count of
    non-null units), then a running sum over earlier days gives the mean."""
    per_day = daily.groupBy("item_id", "date").agg(F.sum("units").alias("_sum"), F.count("units").alias("_n"))
    out = _running_prior_mean(per_day, "item_id", "_sum", "_n", "item_avg_quantity")
    return out.select("item_id", "date", "item_avg_quantity")


def item_avg_quantity(orders: DataFrame, items: DataFrame) -> DataFrame:
    return item_avg_quantity_from_daily(daily_item_sales(orders, items))


def restaurant_avg_revenue(orders: DataFrame) -> DataFrame:
    """Per restaurant and trading day: mean daily revenue over earlier trading days."""
    rev = daily_revenue(orders).withColumn("_one", F.lit(1))
    out = _running_prior_mean(rev, "restaurant_id", "revenue", "_one", "restaurant_avg_revenue")
    return out.select("restaurant_id", "date", "restaurant_avg_revenue")


def build_demand_features(orders: DataFrame, items: DataFrame, materialize: bool = False) -> DataFrame:
    """The demand feature view: :func:`daily_demand_features` without the day's own units,
    keyed by midnight UTC of the day."""
    feats = daily_demand_features(orders, items, materialize)
    return feats.select("restaurant_id", "item_id", midnight_utc(F.col("date")).alias("event_timestamp"),
                        *FEATURE_NAMES, "day_of_week", "is_weekend")


def daily_demand_features(orders: DataFrame, items: DataFrame, materialize: bool = False) -> DataFrame:
    """Per restaurant, item and day: units sold, lags, rolling statistics, item and
    restaurant averages (single precision) and calendar values.

    The daily table feeds both the series windows and the per-item averages;
    with ``materialize`` it is computed once and saved in the checkpoint folder
    instead of being derived from the order join twice."""
    daily = daily_item_sales(orders, items)
    partitions = row_partitions(orders, items)
    by_series = daily
    if materialize:
        daily = cut_lineage(daily)
        by_series = daily.repartition(partitions, *SERIES)
    series = add_demand_rolling(add_demand_lags(by_series))
    trading_day = ["restaurant_id", "date"]
    feats = (series.join(item_avg_quantity_from_daily(daily), ["item_id", "date"], "left").repartition(partitions, *trading_day)
             .join(restaurant_avg_revenue(orders).repartition(partitions, *trading_day), trading_day, "left"))
    return feats.select(
        "restaurant_id", "item_id", "date", "units",
        *[F.col(n).cast("float").alias(n) for n in FEATURE_NAMES],
        weekday0(F.col("date")).cast("bigint").alias("day_of_week"),
        is_weekend(F.col("date")).cast("bigint").alias("is_weekend"),
    )


# ---------------------------------------------------------------------------
# Feature file ingestion.

_TIME_TEXT = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}):(\d{2}):(\d{2})Z?$"


def parse_event_time(text: Column) -> Column:
    """Instant written as ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss``,
    optionally followed by ``Z``, read as UTC; null for any other text.

    Built from the date and clock fields, so the session time zone plays no part."""
    ok = text.rlike(_TIME_TEXT)
    day = F.try_to_date(F.regexp_extract(text, _TIME_TEXT, 1), "yyyy-MM-dd")
    hh = F.regexp_extract(text, _TIME_TEXT, 2).try_cast("int")
    mm = F.regexp_extract(text, _TIME_TEXT, 3).try_cast("int")
    ss = F.regexp_extract(text, _TIME_TEXT, 4).try_cast("int")
    valid = ok & day.isNotNull() & (hh < 24) & (mm < 60) & (ss < 60)
    secs = F.unix_date(day).cast("bigint") * 86400 + hh * 3600 + mm * 60 + ss
    return F.when(valid, F.timestamp_seconds(secs))


def with_event_time(feature_rows: DataFrame) -> DataFrame:
    """Feature rows with ``event_timestamp`` parsed from ``order_date`` (dropped)."""
    cols = [c for c in feature_rows.columns if c != "order_date"]
    out = feature_rows.withColumn("event_timestamp", parse_event_time(F.col("order_date")))
    ordered = ["restaurant_id", "item_id", "event_timestamp"] + [c for c in cols if c not in ("restaurant_id", "item_id")]
    return out.select(*ordered)


# ---------------------------------------------------------------------------
# Point-in-time lookup.


def features_as_of(entities: DataFrame, features: DataFrame, feature_cols=("demand_lag_1", "demand_lag_7"),
                   ttl_days: int = FEATURE_TTL_DAYS, keys=SERIES) -> DataFrame:
    """For each entity row (repeats kept), the values of the latest feature row with
    the same key at or before the entity's time and at most ``ttl_days`` old;
    among feature rows at that latest time the greatest ``demand_lag_1``, then
    ``demand_lag_7`` (nulls lowest).  Unmatched rows get nulls.

    ``features`` must carry ``event_timestamp``.  Two steps, both free of range
    joins and of windows over a whole key:

    1. Same-day: entity and feature rows of one key and UTC day are ordered by
       time (features first on ties) and each entity takes the last feature
       seen, so a partition never holds more than one key-day.
    2. Earlier days: each key-day's best feature row is reduced to one row, and
       a window over one row per key and day (history length, not volume)
       carries the latest earlier day's best row to every entity day.  An
       equi-join on (key, day) brings it back; a same-day match wins.
    The age limit is checked last; the latest match is the only candidate.
    """
    tie = ["demand_lag_1", "demand_lag_7"]
    value_cols = list(dict.fromkeys(list(feature_cols)))
    payload_cols = list(dict.fromkeys(["event_timestamp"] + tie + value_cols))
    f = features.select(*keys, *payload_cols).where(F.col("event_timestamp").isNotNull())
    f = f.withColumn("_day", date_of(f, "event_timestamp"))
    e = entities.select(*keys, "event_timestamp")
    e = e.withColumn("_day", date_of(e, "event_timestamp"))

    # Ordering key of a feature row: time, then the tie-break columns (nulls lowest).
    payload = F.struct(*[F.col(c).alias(c) for c in payload_cols])

    null_payload = F.lit(None).cast(f.select(payload.alias("p")).schema["p"].dataType)
    both = (f.select(*keys, "_day", F.col("event_timestamp").alias("_ts"), F.lit(0).alias("_kind"),
                     payload.alias("_p"),
                     *[F.col(c).alias(f"_o{i}") for i, c in enumerate(tie)])
            .unionByName(e.select(*keys, "_day", F.col("event_timestamp").alias("_ts"), F.lit(1).alias("_kind"),
                                  null_payload.alias("_p"),
                                  *[F.lit(None).cast(f.schema[c].dataType).alias(f"_o{i}") for i, c in enumerate(tie)])))
    w_day = (Window.partitionBy(*keys, "_day")
             .orderBy(F.col("_ts").asc(), F.col("_kind").asc(), *[F.col(f"_o{i}").asc_nulls_first() for i in range(len(tie))],
                      F.col("_p").asc_nulls_first())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same_day = (both.withColumn("_m", F.last("_p", ignorenulls=True).over(w_day))
                .where(F.col("_kind") == 1)
                .select(*keys, "_day", F.col("_ts").alias("event_timestamp"), "_m"))

    # Best feature row of each key and day (latest time, then tie-breaks).
    best_of_day = f.groupBy(*keys, "_day").agg(F.max(F.struct("event_timestamp", *tie, payload.alias("p"))).alias("_b"))
    # Every entity key-day gets the latest earlier day's best row; deriving the
    # key-days from the entities directly keeps this branch independent of the
    # same-day window, so that window runs once.
    need = e.select(*keys, "_day").distinct()
    days = (best_of_day.select(*keys, "_day", F.lit(1).alias("_kind"), F.col("_b.p").alias("_p"))
            .unionByName(need.select(*keys, "_day", F.lit(0).alias("_kind"), null_payload.alias("_p"))))
    w_key = (Window.partitionBy(*keys).orderBy(F.col("_day").asc(), F.col("_kind").asc())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (days.withColumn("_c", F.last("_p", ignorenulls=True).over(w_key))
               .where(F.col("_kind") == 0).select(*keys, "_day", "_c"))

    joined = same_day.join(carried, [*keys, "_day"], "left")
    match = F.coalesce(F.col("_m"), F.col("_c"))
    # Age in exact microseconds, so the session time zone (and daylight saving)
    # cannot move the limit.
    limit = F.lit(int(ttl_days) * 86_400_000_000)
    fresh = F.unix_micros(match["event_timestamp"]) >= F.unix_micros(F.col("event_timestamp")) - limit
    return joined.select(*keys, "event_timestamp",
                         *[F.when(fresh, match[c]).alias(c) for c in value_cols])


def newest_features(features: DataFrame, as_of: Column | None = None, ttl_days: int = FEATURE_TTL_DAYS,
                    keys=SERIES) -> DataFrame:
    """Per key, the feature row with the latest event time from ``as_of - ttl_days`` to
    ``as_of`` (default: the latest event time), both included.

    All values come from that one row, nulls kept.  Among rows of equal time the greatest
    values win, column by column (nulls lowest, NaN highest).  The ``max`` of a struct
    combines before the shuffle, so a hot key sends one row per task."""
    timed = features.where(F.col("event_timestamp").isNotNull())
    as_of = timed.select(F.max("event_timestamp")).scalar() if as_of is None else as_of
    age = F.unix_micros(as_of) - F.unix_micros("event_timestamp")
    values = [c for c in features.columns if c not in keys and c != "event_timestamp"]
    newest = (timed.where(age.between(0, int(ttl_days) * 86_400_000_000)).groupBy(*keys)
              .agg(F.max(F.struct("event_timestamp", *values)).alias("_row")))
    return newest.select(*keys, "_row.*")


# Values used in place of a missing feature in the model input vector, in the
# order of the six features: lag 1, lag 7, rolling mean, rolling std, item
# average quantity, restaurant average revenue.
FEATURE_DEFAULTS = (25.0, 30.0, 28.0, 5.0, 40.0, 15000.0)
VECTOR_CONSTANT = 100.0


def key_code(col: Column, modulus: int) -> Column:
    """Stable code of a text key: first 8 hex digits of its MD5 as an unsigned
    number, modulo ``modulus``."""
    return F.pmod(F.conv(F.substring(F.md5(col), 1, 8), 16, 10).cast("bigint"), F.lit(modulus))


def prediction_features(entities: DataFrame, features: DataFrame, ttl_days: int = FEATURE_TTL_DAYS) -> DataFrame:
    """The 12-value model input of each entity row: key codes, weekday, month,
    weekend flag, the six point-in-time features (defaults when missing) and a
    constant."""
    matched = features_as_of(entities, features, FEATURE_NAMES, ttl_days)
    d = date_of(matched, "event_timestamp")
    vals = [F.coalesce(F.nanvl(F.col(n).cast("double"), F.lit(None).cast("double")), F.lit(dflt))
            for n, dflt in zip(FEATURE_NAMES, FEATURE_DEFAULTS)]
    vec = F.array(
        key_code(F.col("restaurant_id"), 100).cast("double"),
        key_code(F.col("item_id"), 50).cast("double"),
        weekday0(d).cast("double"), F.month(d).cast("double"), is_weekend(d).cast("double"),
        *vals, F.lit(VECTOR_CONSTANT),
    )
    return matched.select("restaurant_id", "item_id", "event_timestamp", vec.alias("features"))
