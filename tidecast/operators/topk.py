"""Exact top-k rows per group without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 64


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list[str], k: int,
                    salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """The first ``k`` rows of each group by ``order_cols`` (ascending), exact.

    Stage one ranks within (group, salt) where the salt is a hash of the
    ordering columns, so a group holding a third of all rows is spread over
    ``salt_buckets`` tasks; only each bucket's first ``k`` rows survive.  Stage
    two ranks the at most ``k * salt_buckets`` survivors of each group.  Groups
    with null keys are groups of their own."""
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in order_cols]), F.lit(salt_buckets))
    order = [F.col(c).asc() for c in order_cols]
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    first = (df.withColumn("_salt", salt).withColumn("_rn", F.row_number().over(w1))
             .where(F.col("_rn") <= k).drop("_rn", "_salt"))
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return first.withColumn("_rn", F.row_number().over(w2)).where(F.col("_rn") <= k).drop("_rn")
