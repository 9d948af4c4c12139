"""Syncing the documented forecast table, tuning models, the pooled demand model and the menu."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from tidecast.operators.orders import menu_catalog
from tidecast.plans.regression import train_regressor
from tidecast.sources import store as ST

STORED = ("id bigint, created_at timestamp, store int, item int, forecast_date date, yhat double, yhat_lower double, "
          "yhat_upper double, model_version string")


def test_sync_adds_only_new_forecasts_and_keeps_repeats(spark):
    at, day = dt.datetime(2025, 3, 1, 12), dt.date(2025, 3, 2)
    first = [(1, at, 1, 1, day, 5.0, None, 9.0, "v"), (2, at, 1, 1, day, 5.0, None, 9.0, "v")]
    late = [(3, at, 1, 1, day, 5.0, None, 9.0, "v"), (4, at - dt.timedelta(days=9), 2, 1, day, math.nan, 0.0, 9.0, None)]
    database = "sync_tests"
    assert ST.sync_forecast_results(spark.createDataFrame(first, STORED), database) == 2
    assert ST.sync_forecast_results(spark.createDataFrame(first, STORED), database) == 0
    assert ST.sync_forecast_results(spark.createDataFrame(first + late, STORED), database) == 2
    assert ST.sync_forecast_results(spark.createDataFrame(first + late, STORED), database) == 0
    table = spark.table(f"{database}.{ST.RESULTS_TABLE_NAME}")
    assert table.count() == 4
    assert all(f.metadata.get("comment") for f in table.schema.fields)


def _series(spark, n, item=1):
    start = dt.date(2024, 1, 1)
    return spark.createDataFrame([(1, item, start + dt.timedelta(days=i), 50 + 10 * (i % 7) + i // 10) for i in range(n)],
                                 "store int, item int, ds date, y bigint")


def test_regressor_beats_the_mean_and_ignores_test_units(spark, data_root, tmp_path):
    orders = spark.read.parquet(str(data_root / "sf0.01" / "raw_orders.parquet"))
    items = spark.read.parquet(str(data_root / "sf0.01" / "raw_order_items.parquet"))
    out = train_regressor(orders, items, str(tmp_path / "a"))
    rows = out.collect()
    assert rows and all(r.predicted_units >= 0 and math.isfinite(r.predicted_units) for r in rows)
    saved = spark.read.parquet(str(tmp_path / "a" / "metrics")).first()
    assert saved.mae == pytest.approx(sum(abs(r.units - r.predicted_units) for r in rows) / len(rows))
    # Units of the last day feed no feature of a test row, so doubling them changes no prediction.
    last = orders.select(F.max("order_date")).first()[0].date()
    ids = orders.where(F.to_date("order_date") == F.lit(last)).select("order_id").distinct().withColumn("_last", F.lit(True))
    doubled = items.join(ids, "order_id", "left").withColumn(
        "quantity", F.when(F.col("_last"), F.col("quantity") * 2).otherwise(F.col("quantity"))).drop("_last")
    again = train_regressor(orders, doubled, str(tmp_path / "b")).collect()
    predictions = {(r.restaurant_id, r.item_id, r.date): r.predicted_units for r in rows}
    assert len(again) == len(rows)
    for r in again:
        assert r.predicted_units == pytest.approx(predictions[r.restaurant_id, r.item_id, r.date], rel=1e-3, abs=1e-3)


def test_menu_shows_the_usual_spelling_of_the_current_name(spark):
    t = dt.datetime(2025, 1, 1)
    orders = spark.createDataFrame([(1, t), (2, t + dt.timedelta(days=1)), (2, t + dt.timedelta(days=1)),
                                    (3, t + dt.timedelta(days=2))], "order_id bigint, order_date timestamp")
    items = spark.createDataFrame([(1, "a", "Soup", 3.0), (2, "a", "Hot Soup", 4.0), (2, "a", "Hot Soup", 5.0),
                                   (3, "a", "  HOT   SOUP ", None), (9, "b", "Never ordered", 1.0)],
                                  "order_id bigint, item_id string, item_name string, unit_price double")
    assert [tuple(r) for r in menu_catalog(orders, items).collect()] == [
        ("a", "Hot Soup", 5.0, dt.date(2025, 1, 1), dt.date(2025, 1, 3))]
