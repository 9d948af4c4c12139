"""Reports for planning a restaurant's stock: days without orders, and the demand to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.dates import date_of, midnight_utc
from tidecast.operators.orders import clean_order_lines, clean_orders, menu_catalog

HISTORY_WEEKS = 13
RECENCY = 0.95  # weight of a week compared with the week after it
T_95 = 2.18  # Student's t for the spread of 13 weeks
TREND = 0.05


def _weekday_dates(first: Column, last: Column, weekday: int) -> Column:
    """How many dates from ``first`` to ``last`` fall on a weekday (Monday is 0)."""
    def up_to(day: Column) -> Column:
        return F.floor((F.unix_date(day) + 3 - weekday) / 7)

    return up_to(last) - up_to(F.date_sub(first, 1))


def find_order_gaps(orders: DataFrame) -> DataFrame:
    """Runs of days without any order of a restaurant: restaurant_id, first_date, last_date,
    gap_days and usual_orders, the orders such days usually have by their weekdays.

    A restaurant is watched from its first order on to the latest order of all.  Weekdays
    are counted, not listed, so the work does not grow with the length of a gap."""
    daily = clean_orders(orders).groupBy("restaurant_id", "date").agg(F.count(F.lit(1)).alias("n"))
    until = daily.select(F.max("date")).scalar()
    whole = Window.partitionBy("restaurant_id")
    weekday = F.weekday("date")
    watched = daily.select(
        "restaurant_id", "date", F.lead("date").over(whole.orderBy("date")).alias("following"), F.min("date").over(whole).alias("start"),
        *[F.sum(F.when(weekday == k, F.col("n")).otherwise(0)).over(whole).alias(f"on_{k}") for k in range(7)]).withColumn("until", until)
    gaps = watched.select("*", F.date_add("date", 1).alias("first_date"), F.coalesce(F.date_sub("following", 1), "until").alias("last_date")).where(
        "last_date >= first_date")
    usual = sum((_weekday_dates(F.col("first_date"), F.col("last_date"), k) * F.coalesce(
        F.try_divide(F.col(f"on_{k}").cast("double"), _weekday_dates(F.col("start"), F.col("until"), k)), F.lit(0.0)) for k in range(7)), F.lit(0.0))
    return gaps.select("restaurant_id", "first_date", "last_date", (F.datediff("last_date", "first_date") + 1).alias("gap_days"), usual.alias("usual_orders"))


def restaurant_demand_report(orders: DataFrame, items: DataFrame, as_of: dt.date | str | None = None, days: int = 7) -> DataFrame:
    """The units of every item that each restaurant is to expect in the ``days`` days after ``as_of``
    (default: the latest order date), from the 13 weeks up to it.

    The expected level is a mean of the weekly units in which later weeks weigh more; the
    restaurant's own weekdays spread it over the days.  The 95% bounds follow from how much
    the weeks differ, at least as much as chance orders would.  Confidence falls with the
    width of the bounds; the trend compares the level with the plain daily mean."""
    if as_of is None:
        as_of = orders.agg(F.max(date_of(orders, "order_date"))).first()[0]  # fixed before the plan, so that it bounds the reads below
    end = F.lit(as_of).cast("date")
    known = orders.where(F.col("order_date") < midnight_utc(F.date_add(end, 1)))
    recent = known.where(F.col("order_date") >= midnight_utc(F.date_sub(end, 7 * HISTORY_WEEKS - 1)))
    age = F.datediff(end, "date")
    lines = clean_order_lines(recent, items)
    weekly = lines.groupBy("restaurant_id", "item_id", F.floor(age / 7).alias("week")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units"))
    weights = sum(RECENCY ** k for k in range(HISTORY_WEEKS))
    demand = weekly.groupBy("restaurant_id", "item_id").agg(
        F.sum("units").alias("total"), F.sum(F.col("units") * F.col("units")).alias("squares"),
        F.greatest(F.sum(F.col("units") * F.pow(F.lit(RECENCY), "week")) / weights, F.lit(0.0)).alias("level"))
    on_weekday = [F.greatest(F.sum(F.when(F.weekday("date") == k, F.col("quantity"))), F.lit(0)) + 1.0 for k in range(7)]
    profile = lines.groupBy("restaurant_id").agg(F.array(*on_weekday).alias("weekdays"))
    share = F.transform("weekdays", lambda units: units / F.aggregate("weekdays", F.lit(0.0), lambda a, x: a + x))
    daily = F.transform(F.sequence(F.lit(1), F.lit(days)), lambda k: F.col("level") * F.get("share", F.weekday(F.date_add(end, k))))
    mean = F.col("total") / HISTORY_WEEKS
    spread = F.greatest((F.col("squares") - HISTORY_WEEKS * mean * mean) / (HISTORY_WEEKS - 1), F.col("level"))
    half = T_95 * F.sqrt(spread * (1 + 1 / HISTORY_WEEKS) * days / 7)
    expected = demand.join(profile.select("restaurant_id", share.alias("share")), "restaurant_id").select(
        "restaurant_id", "item_id", daily.alias("daily_quantity"), half.alias("half"), (F.col("total") / (7 * HISTORY_WEEKS)).alias("usual")).withColumn(
        "q", F.aggregate("daily_quantity", F.lit(0.0), lambda a, x: a + x)).withColumns(
        {"quantity_lower": F.greatest(F.col("q") - F.col("half"), F.lit(0.0)), "quantity_upper": F.col("q") + F.col("half")})
    width = F.col("quantity_upper") - F.col("quantity_lower")
    change, least = F.col("q") / days - F.col("usual"), TREND * F.abs("usual")
    names = menu_catalog(known, items).select("item_id", "item_name")
    return expected.join(names, "item_id", "left").select(
        "restaurant_id", "item_id", "item_name", F.floor(F.col("q") + 0.5).cast("long").alias("forecasted_quantity"), "quantity_lower", "quantity_upper",
        F.when(F.col("q") == 0, 0.0).otherwise(F.greatest(1 - width / (2 * F.col("q")), F.lit(0.0))).alias("confidence_score"),
        F.when(change > least, "increasing").when(change < -least, "decreasing").otherwise("stable").alias("trend"), "daily_quantity")
