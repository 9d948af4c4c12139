"""Drift of the stored features: whether a month's values still look like those before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.dates import utc_date
from tidecast.schemas import FEATURE_NAMES

BASELINE_DAYS = 91
STEPS = 50  # steps of the logarithm by which values are grouped


def feature_drift(features: DataFrame, names: list[str] = FEATURE_NAMES, baseline_days: int = BASELINE_DAYS) -> DataFrame:
    """Per calendar month and feature: the values present in the month and in the days before it
    (n, baseline_n), the shares that are missing, and ``drift``, the greatest distance between the
    two cumulative distributions (Kolmogorov and Smirnov's statistic).

    ``features`` has an event_timestamp and one column per feature; null and NaN are missing.
    Rows are first counted by day and value.  Running sums are taken in two levels, over groups
    of values of nearly the same size and inside each group; as features are 32-bit numbers,
    neither level can grow beyond a few hundred thousand rows, however many rows are stored."""
    day = utc_date("event_timestamp")
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double")).alias("value")) for name in names]))
    daily = features.where("event_timestamp is not null").select(day.alias("day"), values.alias("v")).groupBy("day", "v.feature", "v.value").agg(F.count(F.lit(1)).alias("n"))
    month = F.trunc("day", "month").alias("month")
    later = F.sequence(F.add_months(F.trunc("day", "month"), 1), F.trunc(F.date_add("day", baseline_days), "month"), F.expr("interval 1 month"))
    sides = daily.select(month, "feature", "value", F.col("n").alias("now"), F.lit(0).cast("long").alias("before")).unionByName(
        daily.select(F.explode(later).alias("month"), "feature", "value", F.lit(0).cast("long").alias("now"), F.col("n").alias("before")))
    group = F.floor(F.signum("value") * F.asinh(F.abs("value")) * STEPS)
    counted = sides.groupBy("month", "feature", "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before")).withColumn("group", group)
    groups = counted.groupBy("month", "feature", "group").agg(F.sum("now").alias("all_now"), F.sum("before").alias("all_before"))
    # The group of missing values comes first; it is kept out of the running sums and totals.
    series, present = Window.partitionBy("month", "feature"), F.col("group").isNotNull()
    smaller = series.orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    totals = [F.coalesce(F.sum(F.when(present, F.col(f"all_{side}"))).over(window), F.lit(0)).alias(f"{name}_{side}")
              for side in ("now", "before") for name, window in (("n", series), ("smaller", smaller))]
    rows = [F.sum(f"all_{side}").over(series).alias(f"rows_{side}") for side in ("now", "before")]
    placed = groups.select("month", "feature", "group", *totals, *rows).where("rows_now > 0")
    joined = counted.join(placed.withColumnsRenamed({"month": "_month", "feature": "_feature", "group": "_group"}),
                          (F.col("month") == F.col("_month")) & (F.col("feature") == F.col("_feature")) & F.col("group").eqNullSafe(F.col("_group")))
    inside = Window.partitionBy("month", "feature", "group").orderBy("value")

    def share(side: str):
        return F.try_divide((F.col(f"smaller_{side}") + F.sum(side).over(inside)).cast("double"), F.col(f"n_{side}"))

    apart = joined.withColumn("apart", F.when(F.col("value").isNotNull(), F.abs(share("now") - share("before"))))
    found = apart.groupBy("month", "feature").agg(*[F.first(f"{k}_{side}").alias(f"{k}_{side}") for k in ("n", "rows") for side in ("now", "before")], F.max("apart").alias("drift"))

    def missing(side: str):
        return F.try_divide((F.col(f"rows_{side}") - F.col(f"n_{side}")).cast("double"), F.col(f"rows_{side}"))

    return found.select("month", "feature", F.col("n_now").alias("n"), F.col("n_before").alias("baseline_n"), missing("now").alias("missing_share"),
                        missing("before").alias("baseline_missing_share"), "drift")
