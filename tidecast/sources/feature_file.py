"""The demand feature file: a file source with a fixed schema and an event-time
column written as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.schemas import FEATURE_FILE


def read_feature_file(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read feature rows with the declared schema (never an inferred one).

    ``fmt`` is ``parquet`` or ``csv`` (with a header line); columns the file
    lacks come back null, extra columns are ignored."""
    reader = spark.read.schema(FEATURE_FILE)
    if fmt == "csv":
        return reader.option("header", "true").option("mode", "PERMISSIVE").csv(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unsupported feature file format {fmt!r}")
