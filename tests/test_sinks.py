"""The forecast table sinks and the model store."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidecast.sources import store as ST

BATCH_DDL = ("run_id string, store int, item int, forecast_date date, yhat double, yhat_lower double, "
             "yhat_upper double, model_version string")


def _batch(spark, run="r1", n=6):
    d0 = dt.date(2025, 3, 1)
    return spark.createDataFrame(
        [(run, 1, i % 2, d0 + dt.timedelta(days=i), float(i), 0.0, 2.0 * i, "v") for i in range(n)], BATCH_DDL)


def test_append_never_replaces_and_refuses_a_repeated_batch(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS sink_tests")
    table = "sink_tests.forecasts_append"
    ST.ensure_forecast_table(spark, table)
    assert ST.append_forecasts(_batch(spark, "r1"), table) == 6
    assert ST.append_forecasts(_batch(spark, "r2"), table) == 6
    rows = spark.table(table).collect()
    assert len(rows) == 12 and len({r.id for r in rows}) == 12
    assert len({r.created_at for r in rows}) == 2
    with pytest.raises(ValueError):
        ST.append_forecasts(_batch(spark, "r1"), table)


def test_resumed_append_writes_only_missing_rows_and_keeps_ids(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS sink_tests")
    table = "sink_tests.forecasts_resume"
    ST.ensure_forecast_table(spark, table)
    batch = _batch(spark, "r9", 10)
    ST.append_forecasts(batch.where(F.col("yhat") < 4), table, check_ids=False)
    first_ids = {r.id for r in spark.table(table).collect()}
    assert ST.resume_forecast_append(batch, table) == 6
    assert ST.resume_forecast_append(batch, table) == 0
    rows = spark.table(table).collect()
    assert len(rows) == 10 and len({r.id for r in rows}) == 10
    assert first_ids <= {r.id for r in rows}


def test_tables_reattach_to_their_files_in_a_new_catalog(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS sink_tests")
    table = "sink_tests.forecasts_reattach"
    ST.ensure_forecast_table(spark, table)
    ST.append_forecasts(_batch(spark, "r5"), table)
    # Forget the table in the catalog only (its files stay), as a new session would.
    spark.sql(f"DROP TABLE {table}")
    ST.ensure_forecast_table(spark, table)
    assert spark.table(table).count() == 6
    ST.append_forecasts(_batch(spark, "r6"), table)
    assert spark.table(table).count() == 12


def test_training_job_side_effects(spark, data_root, tmp_path):
    import json
    from tidecast.plans.training import train_models
    raw = spark.read.parquet(str(data_root / "sf0.01" / "raw_sales_data.parquet"))
    run = train_models(raw, str(tmp_path / "models"), run_id="run-test", database="train_tests")
    models = run.models.collect()
    assert models and all(r.run_id == "run-test" for r in models)
    # The sales table holds the conformed window and keeps its column comments.
    table = spark.table("train_tests.raw_sales_data")
    assert table.count() == run.rows_written > 0
    comments = {c.name: c.description for c in spark.catalog.listColumns("train_tests.raw_sales_data")}
    assert comments["sales"] and comments["processing_timestamp"]
    assert table.select("processing_timestamp").distinct().count() == 1
    # Running again replaces the table instead of adding a second copy.
    again = train_models(raw, str(tmp_path / "models"), run_id="run-test-2", database="train_tests")
    assert spark.table("train_tests.raw_sales_data").count() == again.rows_written == run.rows_written
    logged = {r.run_id: r for r in spark.table("train_tests.training_runs").collect()}
    assert set(logged) == {"run-test", "run-test-2"}
    assert json.loads(logged["run-test"].params_json)["changepoint_prior_scale"] == 0.05
    assert run.readiness.series_in_scope >= run.readiness.sufficient_series
