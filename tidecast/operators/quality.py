"""Profile of the sales panel, computed in one aggregation pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _distinct_with_null(name: str):
    # count(DISTINCT x) ignores null; a null counts as one more value when present.
    return (F.count_distinct(name) + F.coalesce(F.max(F.col(name).isNull().cast("int")), F.lit(0))).cast("bigint")


def sales_quality_report(sales: DataFrame) -> DataFrame:
    """Size, date range, distinct stores and items, per-column completeness and
    statistics of non-null daily sales; one row (counts 0, the rest null, when
    there are no rows)."""
    return sales.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        _distinct_with_null("store").alias("distinct_stores"),
        _distinct_with_null("item").alias("distinct_items"),
        F.count("date").alias("date_non_null"),
        F.count("store").alias("store_non_null"),
        F.count("item").alias("item_non_null"),
        F.count("sales").alias("sales_non_null"),
        F.try_divide(F.count("sales").cast("double"), F.count(F.lit(1)).cast("double")).alias("sales_completeness"),
        F.count("sales").alias("sales_count"),
        F.avg("sales").alias("sales_mean"),
        F.stddev_samp("sales").alias("sales_stddev"),
        F.min("sales").alias("sales_min"),
        F.max("sales").alias("sales_max"),
    )


OVERVIEW = ["total_records", "first_date", "last_date", "distinct_stores", "distinct_items"]
COMPLETENESS = ["date_non_null", "store_non_null", "item_non_null", "sales_non_null", "sales_completeness"]
STATISTICS = ["sales_count", "sales_mean", "sales_stddev", "sales_min", "sales_max"]


def sales_overview(sales: DataFrame) -> DataFrame:
    """Row count, date range and distinct stores and items (one row)."""
    return sales_quality_report(sales).select(*OVERVIEW)


def sales_completeness(sales: DataFrame) -> DataFrame:
    """Non-null counts of the four data columns and the share of rows with sales."""
    return sales_quality_report(sales).select(*COMPLETENESS)


def sales_statistics(sales: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of non-null sales."""
    return sales_quality_report(sales).select(*STATISTICS)
