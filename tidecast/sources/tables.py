"""Reading the input tables of the forecasting service.

Every table is one Parquet dataset named ``<name>.parquet`` under a data folder.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_sales_data")


def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_orders")


def raw_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_order_items")


def stored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_forecasts")


def saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_models")


def scan_sales(spark: SparkSession, table_or_path: str) -> DataFrame:
    """The sales panel from a catalog table name or a Parquet path."""
    if "/" in table_or_path or table_or_path.endswith(".parquet"):
        return spark.read.parquet(table_or_path)
    return spark.table(table_or_path)
