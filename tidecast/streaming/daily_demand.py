"""Daily demand kept up to date while orders and their lines stream in.

Orders and order lines are read as one file stream.  What later batches need is kept
in two tables partitioned by batch id, not in the memory of the stream:

* ``orders`` -- id, restaurant and day of every order, at its first delivery.  A
  re-sent order is found there and dropped.
* ``lines`` -- each batch's lines summed per order and item.  Lines of orders not yet
  known have no restaurant; when their order arrives, that batch adds them again,
  complete.

Each line is counted in exactly one batch, whether it comes before or after its
order and however late, so the daily table is the sum of the complete rows of
``lines``.  A batch looks only at the part of the tables within its own range of order
ids; ids rise over time, so file statistics skip most of the history.

Batch ``n`` reads the partitions below ``n`` and replaces its own, so a batch replayed
after a failure changes nothing.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidecast.functions.dates import date_of
from tidecast.operators.orders import DAILY_KEYS, normalize_restaurant
from tidecast.streaming.files import stream_location


def _stream(spark: SparkSession, path: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_location(path))


def _earlier(spark: SparkSession, path: str, columns: T.StructType, batch_id: int, first_id, last_id) -> DataFrame:
    """Rows that batches before ``batch_id`` saved for orders in a range of ids."""
    if batch_id == 0:
        return spark.createDataFrame([], columns)
    saved = spark.read.schema(T.StructType([*columns.fields, T.StructField("batch_id", T.LongType())])).parquet(path)
    return saved.where((F.col("batch_id") < batch_id) & F.col("order_id").between(first_id, last_id)).drop("batch_id")


def add_batch(batch: DataFrame, batch_id: int, log_path: str) -> None:
    """Save what a batch of orders (``is_order``) and lines adds to the tables under ``log_path``."""
    spark = batch.sparkSession
    orders_path, lines_path = os.path.join(log_path, "orders"), os.path.join(log_path, "lines")
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first_id, last_id = batch.agg(F.min("order_id"), F.max("order_id")).first()
        arrived = batch.where("is_order").select("order_id", "restaurant_id", "date")
        known = _earlier(spark, orders_path, arrived.schema, batch_id, first_id, last_id)
        new_path = os.path.join(orders_path, f"batch_id={batch_id}")
        arrived.dropDuplicates(["order_id"]).join(known, "order_id", "left_anti").write.mode("overwrite").parquet(new_path)
        new = spark.read.schema(arrived.schema).parquet(new_path)

        def summed(lines: DataFrame) -> DataFrame:
            return lines.groupBy("order_id", *DAILY_KEYS).agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines"))

        now = summed(batch.where("not is_order").select("order_id", "item_id", "quantity").join(known.unionByName(new), "order_id", "left"))
        waiting = _earlier(spark, lines_path, now.schema, batch_id, first_id, last_id).where("restaurant_id is null")
        complete = waiting.drop("restaurant_id", "date").join(new, "order_id").select(now.columns)
        now.unionByName(complete).write.mode("overwrite").parquet(os.path.join(lines_path, f"batch_id={batch_id}"))
    finally:
        batch.unpersist()


def start_daily_demand(spark: SparkSession, orders_path: str, items_path: str, log_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream from two Parquet files or folders of files.

    Orders without a restaurant are left out, and their lines with them."""
    orders = _stream(spark, orders_path, max_files_per_trigger)
    orders = orders.select("order_id", normalize_restaurant(F.col("restaurant_id")).alias("restaurant_id"),
                           date_of(orders, "order_date").alias("date"), F.lit(True).alias("is_order")).where("restaurant_id is not null")
    lines = _stream(spark, items_path, max_files_per_trigger).select("order_id", "item_id", "quantity", F.lit(False).alias("is_order"))
    both = orders.unionByName(lines, allowMissingColumns=True).where("order_id is not null")
    writer = both.writeStream.foreachBatch(lambda batch, batch_id: add_batch(batch, batch_id, log_path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def daily_demand_table(spark: SparkSession, log_path: str) -> DataFrame:
    """The daily table: sums of every batch added up per key, each order counted once."""
    try:
        log = spark.read.parquet(os.path.join(log_path, "lines"))
    except AnalysisException:
        return spark.createDataFrame([], "restaurant_id string, item_id string, date date, units bigint, "
                                         "lines bigint, orders bigint")
    return (log.where("restaurant_id is not null").groupBy(*DAILY_KEYS)
            .agg(F.sum("units").alias("units"), F.sum("lines").alias("lines"), F.count_distinct("order_id").alias("orders")))
