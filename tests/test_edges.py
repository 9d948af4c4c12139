"""Cases at the edges of the forecast jobs: late rows, series without days left, missing values."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F


def _panel(spark, spans):
    rows = [(datetime.combine(start + timedelta(days=i), datetime.min.time()), store, 1, 10 + i % 7)
            for store, start, days in spans for i in range(days)]
    return spark.createDataFrame(rows, "date timestamp, store int, item int, sales bigint")


def test_window_bounds_reach_the_scan_and_keep_both_end_days(spark, tmp_path):
    from tidecast.operators.sales import recent_sales
    times = ["2025-03-01 23:59:59", "2025-03-02 00:00:00", "2025-05-31 23:59:59", "2025-06-01 00:00:00"]
    path = str(tmp_path / "sales")
    spark.createDataFrame([(t, 1, 1, 5) for t in times], "date string, store int, item int, sales bigint").withColumn(
        "date", F.col("date").cast("timestamp")).write.parquet(path)
    window = recent_sales(spark.read.parquet(path), "2025-05-31")
    assert sorted(r.date for r in window.collect()) == [date(2025, 3, 2), date(2025, 5, 31)]
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date,2025-03-02" in plan and "LessThan(date,2025-06-01" in plan


def test_late_forecast_row_revises_its_notice_and_a_restart_repeats_none(spark, tmp_path):
    from tidecast.streaming.notifications import flush_notices, read_notices, start_notifications
    schema = "id long, created_at timestamp, store int, item int, forecast_date date, yhat double, yhat_lower double, yhat_upper double, model_version string"
    feed, log, sent, state = (str(tmp_path / name) for name in ("feed", "log", "sent", "state"))

    def arrive(*rows):
        spark.createDataFrame([(i, datetime(2025, 1, day), 1, i, date(2025, 2, 1), 1.0, 0.5, 1.5, "v") for i, day in rows], schema).coalesce(
            1).write.mode("append").parquet(feed)
        start_notifications(spark, feed, log, sent, state).awaitTermination()

    arrive((1, 1), (2, 1), (3, 2))  # the first day is complete when the second begins
    arrive((4, 1))
    start_notifications(spark, feed, log, sent, state).awaitTermination()
    flush_notices(spark, log, sent)
    assert {r.run_date.day: r["count"] for r in read_notices(spark, sent).collect()} == {1: 3, 2: 1}
    assert spark.read.parquet(sent).count() == 3  # two for the first day, one for the second
