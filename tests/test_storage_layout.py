"""What jobs read and write on storage: pruned windows, batch partitions, few files, even ranges."""

import datetime as dt

from pyspark.sql import functions as F
from tidecast.operators.sales import recent_sales
from tidecast.plans.scoring import usable_models
from tidecast.schemas import SAVED_MODELS
from tidecast.sources import store as ST

BATCH = "store int, item int, forecast_date date, yhat double, yhat_lower double, yhat_upper double, model_version string"


def set_until_end(spark, request, name, value):
    """Set a session setting until the test ends."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    request.addfinalizer(lambda: spark.conf.set(name, before))


def _rows_scanned(df):
    """Runs ``df`` and returns its rows and how many rows its one scan gave out."""
    rows = df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    assert leaves.size() == 1
    return rows, leaves.apply(0).metrics().apply("numOutputRows").value()


def test_the_default_window_reads_only_its_own_files(spark, tmp_path, request):
    path = str(tmp_path / "sales.parquet")
    # Times in this form have statistics, which the scan skips files by.
    set_until_end(spark, request, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    for year in range(2021, 2025):
        days = [(dt.datetime(year, 12, 31) - dt.timedelta(days=i), 1, 1, i) for i in range(200)]
        (spark.createDataFrame(days, "date timestamp, store int, item int, sales bigint").coalesce(1)
         .write.mode("append").parquet(path))
    rows, scanned = _rows_scanned(recent_sales(spark.read.parquet(path)))
    assert len(rows) == 91 and max(r.date for r in rows) == dt.date(2024, 12, 31)
    assert scanned == 200  # one of four files
    assert recent_sales(spark.read.parquet(path).where("sales < 0")).count() == 0


def _batch(spark, day, value, n=4):
    return spark.createDataFrame([(1, i, day + dt.timedelta(days=i), value, None, value, "v") for i in range(n)], BATCH)


def test_a_batch_is_read_alone_and_a_retried_append_stores_it_once(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS layout_tests")
    table, day = "layout_tests.forecasts", dt.date(2025, 3, 1)
    noon = dt.datetime(2025, 3, 1, 12)
    assert ST.append_forecasts(_batch(spark, day, 1.0), table, "first", noon, batch_id="first") == 4
    assert ST.append_forecasts(_batch(spark, day, 2.0), table, "second", noon, batch_id="second") == 4
    # The first attempt stopped part-way; the second one runs after midnight.
    part = _batch(spark, day, 3.0).where("item < 2")
    assert ST.append_forecasts(part, table, "third", noon, check_ids=False, batch_id="third") == 2
    assert ST.append_forecasts(_batch(spark, day, 3.0), table, "third", noon + dt.timedelta(days=1), check_ids=False, batch_id="third") == 4
    assert spark.table(table).count() == 12
    rows, scanned = _rows_scanned(ST.read_batch(spark, table, "third"))
    assert len(rows) == scanned == 4 and {r.yhat for r in rows} == {3.0}
    assert ST.read_batch(spark, table, "absent").count() == 0


def _models(spark, rows):
    partial = spark.createDataFrame(rows, "store int, item int, status string, k double")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in SAVED_MODELS.fields if f.name not in (*partial.columns, "run_id", "saved_at", "params_json")]
    return partial.select("*", *missing)


def test_a_run_of_many_tasks_is_saved_as_few_files(spark, tmp_path):
    path = str(tmp_path / "models")
    models = _models(spark, [(i, 1, "ok", 0.5) for i in range(200)]).repartition(40)
    ST.save_models(models, path, "12e4", "{}")
    ST.save_models(models.where("store < 3").drop("objective").withColumn("objective", F.lit(1.0)), path, "b", "{}")
    run = ST.load_models(spark, path, "12e4")
    assert run.count() == 200 and run.first().run_id == "12e4"  # not read as a number
    assert len(list((tmp_path / "models" / "run_id=12e4").glob("*.parquet"))) <= 4


def test_a_failed_later_save_does_not_hide_a_usable_model(spark):
    saved = _models(spark, [(1, 1, "ok", 1.0), (1, 1, "ok", 2.0), (1, 1, "failed: no rows", None), (2, 1, "failed: no rows", None)]).withColumn("run_id", F.lit("r"))
    at = F.when(F.col("k") == 1, dt.datetime(2025, 1, 1)).when(F.col("k") == 2, dt.datetime(2025, 1, 2)).otherwise(dt.datetime(2025, 1, 3))
    assert [(r.store, r.k) for r in usable_models(saved.withColumn("saved_at", at)).collect()] == [(1, 2.0)]


def test_jobs_record_how_many_rows_they_wrote(spark, data_root):
    from tidecast import runs
    data = str(data_root / "odd")
    written = runs.ingest_sales(spark, data, "count_tests").count()
    assert spark.table("count_tests.ingest_runs").first().rows_written == str(written)
    added = runs.sync_forecast_results(spark, data, "count_tests").count()
    runs.sync_forecast_results(spark, data, "count_tests")
    assert {r.rows_added for r in spark.table("count_tests.sync_runs").collect()} == {str(added), "0"}
