"""A seeded synthetic sales panel: one row per store, item and day.

The demand of a store and item on a day is::

    base + yearly wave x popularity + weekend lift + holiday lift
         + growth x days since start x location + noise

truncated toward zero and floored at 0, where per store ``size`` ~ U(0.7, 1.3)
and ``location`` ~ N(1, 0.2), per store and item ``base`` ~ N(100, 30) x size
and ``popularity`` ~ U(0.5, 2), and per row ``noise`` ~ N(0, 15).

Every draw is a function of (seed, keys, date, purpose) through a 64-bit hash,
so the panel is the same however Spark partitions or orders the work, and any
slice can be regenerated alone.  Keys are a ``range``; days come from exploding
a date sequence per key, so the job is parallel from the first stage.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.dates import demand_effect_columns

DEFAULT_SEED = 42
# Draw parameters of the simulator: uniform bounds and normal (mean, sd) pairs.
SIZE_RANGE = (0.7, 1.3)
LOCATION = (1.0, 0.2)
BASE = (100.0, 30.0)
POPULARITY_RANGE = (0.5, 2.0)
NOISE_SD = 15.0
GROWTH_PER_DAY = 0.02


def _uniform(seed: int, purpose: str, *keys: Column) -> Column:
    # A hash of (seed, purpose, keys) mapped to (0, 1); never exactly 0 or 1.
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *keys)
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))


def _normal(seed: int, purpose: str, *keys: Column) -> Column:
    # Box-Muller transform of two hashed uniforms.
    u1 = _uniform(seed, purpose + ":1", *keys)
    u2 = _uniform(seed, purpose + ":2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def generate_sales_for(keys: DataFrame, start: Column, end: Column, seed: int = DEFAULT_SEED) -> DataFrame:
    """The panel for the (store, item) pairs of ``keys`` over [start, end], both
    ends included; ``start`` and ``end`` are date Columns (literals or scalar
    subqueries)."""
    s, i = F.col("store"), F.col("item")
    with_draws = keys.select(
        s.cast("int").alias("store"), i.cast("int").alias("item"),
        (F.lit(SIZE_RANGE[0]) + F.lit(SIZE_RANGE[1] - SIZE_RANGE[0]) * _uniform(seed, "size", s)).alias("_size"),
        (F.lit(LOCATION[0]) + F.lit(LOCATION[1]) * _normal(seed, "location", s)).alias("_location"),
        (F.lit(POPULARITY_RANGE[0]) + F.lit(POPULARITY_RANGE[1] - POPULARITY_RANGE[0])
         * _uniform(seed, "popularity", s, i)).alias("_popularity"),
        (F.lit(BASE[0]) + F.lit(BASE[1]) * _normal(seed, "base", s, i)).alias("_base0"),
    )
    rows = with_draws.withColumn("date", F.explode(F.sequence(start, end)))
    yearly, weekend, holiday, days = demand_effect_columns(F.col("date"), start)
    noise = F.lit(NOISE_SD) * _normal(seed, "noise", F.col("store"), F.col("item"), F.col("date"))
    demand = (F.col("_base0") * F.col("_size") + yearly * F.col("_popularity") + weekend + holiday
              + F.lit(GROWTH_PER_DAY) * days * F.col("_location") + noise)
    sales = F.greatest(F.lit(0), demand.cast("bigint"))
    return rows.select("date", "store", "item", sales.alias("sales"))


def generate_sales(spark: SparkSession, stores: int, items: int, start: str, end: str,
                   seed: int = DEFAULT_SEED) -> DataFrame:
    """Panel for stores 1..``stores`` and items 1..``items`` from ``start`` to ``end``."""
    keys = spark.range(stores * items).select(
        (F.col("id") / items).cast("int").alias("_s"), F.pmod(F.col("id"), F.lit(items)).alias("_i"))
    keys = keys.select((F.col("_s") + 1).alias("store"), (F.col("_i") + 1).alias("item"))
    return generate_sales_for(keys, F.to_date(F.lit(start)), F.to_date(F.lit(end)), seed)
