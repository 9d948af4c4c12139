"""The file streams batch by batch: late, repeated and replayed input."""

import datetime as dt

import pytest

from tidecast.streaming.daily_demand import add_batch, daily_demand_table
from tidecast.streaming.files import stream_location

SCHEMA = "order_id long, restaurant_id string, date date, item_id string, quantity int, is_order boolean"
DAY = dt.date(2025, 1, 1)


def _order(order_id, restaurant="r", day=DAY):
    return (order_id, restaurant, day, None, None, True)


def _line(order_id, quantity, item="i"):
    return (order_id, None, None, item, quantity, False)


def test_each_line_counts_once_whenever_it_comes(spark, tmp_path):
    log = str(tmp_path)
    batches = [
        [_order(1), _line(1, 2), _line(2, 5), _line(2, 5), _line(9, 1)],  # order 2 is still to come, order 9 never does
        [_order(1), _order(2), _order(2), _line(1, 3)],  # order 1 again, with a late line
        [_order(2, "r", DAY), _line(2, 7), _order(3), _line(3, None)],
        [],
    ]
    want = [(2, 1, 1), (15, 4, 2), (22, 6, 3), (22, 6, 3)]
    for number, rows in enumerate(batches):
        for _ in range(2):  # the second time stands for a replay after a failure
            add_batch(spark.createDataFrame(rows, SCHEMA), number, log)
            assert [tuple(r) for r in daily_demand_table(spark, log).collect()] == [("r", "i", DAY, *want[number])]


def test_notices_come_when_a_day_is_over_and_again_for_late_rows(spark, tmp_path):
    from tidecast.streaming.notifications import flush_notices, read_notices, start_notifications
    feed, log, sent, checkpoint = (str(tmp_path / n) for n in ("feed", "log", "sent", "checkpoint"))
    schema = ("id long, store int, item int, forecast_date date, yhat double, yhat_lower double, yhat_upper double, "
              "model_version string, created_at timestamp")

    def arrive(*days):
        rows = [(i, 1, i, DAY, 1.0, 0.0, 2.0, None, day and dt.datetime(2025, 1, day, 12)) for i, day in enumerate(days)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(feed)
        start_notifications(spark, feed, log, sent, checkpoint).awaitTermination()
        return sorted((r.run_date.day, r["count"]) for r in spark.read.parquet(sent).collect() if r.run_date)

    assert arrive(1, 1, None) == []
    assert arrive(2) == [(1, 2)]
    assert arrive(3, 3) == [(1, 2), (2, 1)]
    assert arrive(1, 3) == [(1, 2), (1, 3), (2, 1)]
    flush_notices(spark, log, sent)
    assert sorted((r.run_date and r.run_date.day or 0, r["count"]) for r in read_notices(spark, sent).collect()) == [(0, 1), (1, 3), (2, 1), (3, 3)]


@pytest.mark.parametrize("table", ["sales.parquet", "sales.parquet/", "sales"])
def test_a_stream_reads_a_folder_of_files_or_one_file(spark, tmp_path, table):
    folder = f"{tmp_path}/{table}"
    spark.range(6).repartition(3).write.parquet(folder)
    spark.range(50).write.parquet(f"{tmp_path}/more_sales.parquet")
    one_file = next((tmp_path / table).glob("part-*.parquet"))
    for number, path in enumerate([folder, str(one_file)]):
        copy = f"{tmp_path}/copy{number}"
        stream = spark.readStream.schema("id long").parquet(stream_location(path))
        writer = stream.writeStream.option("checkpointLocation", f"{tmp_path}/checkpoint{number}").trigger(availableNow=True)
        writer.start(copy, format="parquet").awaitTermination()
        assert sorted(spark.read.parquet(copy).collect()) == sorted(spark.read.parquet(path).collect())
