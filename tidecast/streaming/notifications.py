"""Dashboard notices as forecast batches land in the forecast table.

The forecast table is read as a file stream.  Batches are grouped by the UTC
day of ``created_at`` and the model version.  Each micro-batch writes, per
group, its row count and its own first five rows (store, item, forecast_date,
id order) to a log partitioned by batch id and day -- five rows per group and batch,
never a whole group.  A group's notice combines its log entries: counts add
up and the first five of the kept candidates are the group's first five.

A group is complete once rows of a later day have arrived; its notice then goes
to the notice table.  Rows that arrive later still are counted in a revised
notice.  A notice is sent only if none with that count was sent for the group, so
a replayed batch sends nothing twice.  A batch reads only the log of the days it
touched and of the day that was the latest before it.  ``flush_notices`` emits the groups still
open when a finite stream ends.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from tidecast.functions.dates import date_of
from tidecast.operators.topk import top_k_per_group
from tidecast.streaming.files import stream_location

PREVIEW_ROWS = 5
GROUP = ["run_date", "model_version"]
PREVIEW_FIELDS = ["store", "item", "forecast_date", "yhat", "yhat_lower", "yhat_upper"]


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _partials(batch: DataFrame) -> DataFrame:
    # Per group of this batch: its row count and its own first five rows.  One
    # grouping (null versions form a group of their own); the preview rows come
    # from an exact salted top-k, so a huge batch group is never ranked in one task.
    rows = batch.withColumn("run_date", date_of(batch, "created_at"))
    order = ["store", "item", "forecast_date", "id"]
    top = top_k_per_group(rows, GROUP, order, PREVIEW_ROWS).withColumn("_top", F.lit(True))
    marked = rows.withColumn("_top", F.lit(False)).unionByName(top)
    cand = F.struct("store", "item", "forecast_date", "id", *PREVIEW_FIELDS[3:])
    return marked.groupBy(*GROUP).agg(
        F.count_if(~F.col("_top")).alias("count"),
        F.collect_list(F.when(F.col("_top"), cand)).alias("candidates"))


def notices_from_log(spark: SparkSession, log_path: str) -> DataFrame:
    """One notice per group from the log of partial results.

    A group's log entries hold at most five candidates per batch; their first
    five are the group's first five."""
    return _notices(_read_log(spark, log_path))


def _read_log(spark: SparkSession, log_path: str) -> DataFrame:
    # A log without any dated row has no day to tell the column's type from.
    return spark.read.parquet(log_path).withColumn("run_date", F.col("run_date").cast("date"))


def _notices(log: DataFrame) -> DataFrame:
    agg = log.groupBy(*GROUP).agg(F.sum("count").alias("count"),
                                  F.flatten(F.collect_list("candidates")).alias("_c"))
    first = F.slice(F.sort_array("_c"), 1, PREVIEW_ROWS)
    preview = F.transform(first, lambda c: F.struct(*[c[f].alias(f) for f in PREVIEW_FIELDS]))
    return agg.select(*GROUP, F.lit("new_predictions").alias("type"), F.col("count").cast("bigint").alias("count"),
                      preview.alias("predictions"))


def _send(spark: SparkSession, notices: DataFrame, notices_path: str) -> None:
    sent = _read_if_present(spark, notices_path)
    if sent is not None:
        same = [*GROUP, "count"]
        sent = sent.select(*same)
        notices = notices.join(sent, [notices[g].eqNullSafe(sent[g]) for g in same], "left_anti")
    notices.write.mode("append").parquet(notices_path)


def _send_complete(spark: SparkSession, log_path: str, notices_path: str, batch_id: int) -> None:
    """Notices of the groups that batch ``batch_id`` completed or added to."""
    log = _read_log(spark, log_path).where(F.col("batch_id") <= batch_id)
    earlier = F.col("batch_id") < batch_id
    before, latest = log.agg(F.max(F.when(earlier, F.col("run_date"))), F.max("run_date")).first()
    days = log.where(~earlier).select("run_date").unionByName(spark.range(1).select(F.lit(before).cast("date").alias("run_date"))).distinct()
    _send(spark, _notices(log.where(F.col("run_date") < F.lit(latest)).join(F.broadcast(days), "run_date", "left_semi")), notices_path)


def start_notifications(spark: SparkSession, forecasts_path: str, log_path: str, notices_path: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the notice stream over the forecast table files at ``forecasts_path``."""
    schema = spark.read.parquet(forecasts_path).schema
    stream = spark.readStream.schema(schema).parquet(stream_location(forecasts_path))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder = os.path.join(log_path, f"batch_id={batch_id}")
        _partials(batch).write.mode("overwrite").partitionBy("run_date").parquet(folder)
        _send_complete(batch.sparkSession, log_path, notices_path, batch_id)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def flush_notices(spark: SparkSession, log_path: str, notices_path: str) -> None:
    """Emit the notices of groups still open (for a stream that has ended)."""
    if _read_if_present(spark, log_path) is not None:
        _send(spark, notices_from_log(spark, log_path), notices_path)


def read_notices(spark: SparkSession, notices_path: str) -> DataFrame:
    """The last notice of each group: the one that counts the most rows."""
    sent = spark.read.parquet(notices_path)
    last = sent.groupBy(*GROUP).agg(F.max_by(F.struct("type", "count", "predictions"), "count").alias("n"))
    return last.select(*GROUP, "n.*")
