"""Laws of the forecast jobs: results do not depend on partitioning or row
order, intervals cover about 95% of data that follows the model, and the
daily-demand stream equals the batch job, including after a restart."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F


def _weekly_panel(spark, days, n_series=40, seed=11):
    # Made-up panel for the test: weekly pattern plus normal noise.
    rng = np.random.default_rng(seed)
    rows = []
    start = dt.date(2023, 1, 1)
    for s in range(1, n_series + 1):
        level = rng.uniform(50, 200)
        for i in range(days):
            d = start + dt.timedelta(days=i)
            y = level + 10 * np.sin(2 * np.pi * i / 7) + rng.normal(0, 0.05 * level)
            rows.append((dt.datetime.combine(d, dt.time()), s, 1, int(round(y))))
    return spark.createDataFrame(rows, "date timestamp, store int, item int, sales bigint")


def test_intervals_cover_about_95_percent_of_model_noise(spark):
    from tidecast.plans.evaluation import interval_coverage_backtest
    out = interval_coverage_backtest(_weekly_panel(spark, 730)).collect()
    pooled = [r for r in out if r.store is None]
    assert len(pooled) == 1 and pooled[0].n_test == 40 * 15
    assert 0.88 <= pooled[0].coverage <= 1.0
    assert all(0 <= r.coverage <= 1 for r in out)


def test_short_history_backtest_with_yearly_cycle_off(spark):
    from tidecast.plans.evaluation import forecast_backtest, interval_coverage_backtest
    panel = _weekly_panel(spark, 200)
    off = interval_coverage_backtest(panel, yearly=False).where("store is null").first()
    assert 0.88 <= off.coverage <= 1.0
    on = {r.store: r.mae for r in forecast_backtest(panel).collect()}
    without = {r.store: r.mae for r in forecast_backtest(panel, yearly=False).collect()}
    assert sum(without.values()) < sum(on.values())
    assert all(r.mse >= r.mae ** 2 - 1e-9 for r in forecast_backtest(panel, yearly=False).collect())


def test_stream_equals_batch_and_survives_a_restart(spark, data_root, tmp_path):
    from tidecast.operators.orders import daily_item_sales
    from tidecast.streaming.daily_demand import daily_demand_table, start_daily_demand

    src = data_root / "odd"
    orders = spark.read.parquet(str(src / "raw_orders.parquet"))
    items = spark.read.parquet(str(src / "raw_order_items.parquet"))
    # The orders arrive as several files; the copy is made for the test.
    inbox = tmp_path / "inbox"
    parts = orders.withColumn("_part", F.pmod(F.col("order_id"), F.lit(3)))
    for k in range(3):
        parts.where(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(str(inbox / f"part{k}"))
    files = sorted(p for p in inbox.rglob("*.parquet"))
    feed = tmp_path / "feed"
    feed.mkdir()
    # A third of the lines arrive only after the first run, some of them for orders it has read.
    late = F.pmod(F.xxhash64("order_id", "item_id"), F.lit(3)) == 0
    items.where(~late).write.parquet(str(tmp_path / "lines"))
    items_path = str(tmp_path / "lines")
    log, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    os.link(files[0], feed / "a.parquet")
    start_daily_demand(spark, str(feed), items_path, log, ckpt, max_files_per_trigger=1).awaitTermination()
    # Restart with more files: the checkpoint resumes where the first run stopped.
    items.where(late).write.mode("append").parquet(items_path)
    os.link(files[1], feed / "b.parquet")
    os.link(files[2], feed / "c.parquet")
    start_daily_demand(spark, str(feed), items_path, log, ckpt, max_files_per_trigger=1).awaitTermination()
    got = sorted(tuple(r) for r in daily_demand_table(spark, log).collect())
    want = sorted(tuple(r) for r in daily_item_sales(orders, items).collect())
    assert got == want
