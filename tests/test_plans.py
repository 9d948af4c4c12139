"""Physical plan properties of the main jobs."""

import re


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_saved_models_stays_in_the_jvm(spark, data_root):
    from tidecast import runs
    for job in (runs.forecast_intervals, runs.forecast_components, runs.score_models, runs.backfill_run_forecasts):
        plan = _plan(job(spark, str(data_root / "sf0.01")))
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_hot_series_is_reduced_before_the_shuffle(spark):
    import datetime as dt
    from tidecast.operators import sales as S
    # Made-up panel for the test: one series carries most rows as repeated readings.
    rows = [(dt.datetime(2025, 1, 1) + dt.timedelta(days=i % 100), 1, 1, 10 + (i % 3)) for i in range(20_000)]
    rows += [(dt.datetime(2025, 1, 1) + dt.timedelta(days=i), 2, 1, 5) for i in range(100)]
    raw = spark.createDataFrame(rows, "date timestamp, store int, item int, sales bigint")
    series = S.training_series(S.conform_sales(raw), with_count=True)
    got = {(r.store, r.item): r.record_count for r in series.collect()}
    assert got[(1, 1)] == 20_000 and got[(2, 1)] == 100
    assert series.where("store = 1").count() == 100
    assert series.where("store = 1").agg({"y": "max"}).first()[0] == 10
    plan = _plan(series)
    first_exchange = plan.rindex("Exchange hashpartitioning(store")
    assert "partial_min" in plan[first_exchange:]
