"""Demand reports against what was sold later, the stores' lookup response, and counted quarantine rows."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tidecast import runs
from tidecast.operators.planning import find_order_gaps

DAYS = 7


def test_reported_demand_beats_last_week_and_keeps_its_bounds(spark, data_root):
    data = str(data_root / "sf0.01")
    last = runs.daily_item_sales(spark, data).agg(F.max("date")).first()[0]
    as_of = last - dt.timedelta(days=DAYS)
    report = {(r.restaurant_id, r.item_id): r for r in runs.restaurant_demand_report(spark, data, as_of.isoformat()).collect()}
    sold, before, recent = {}, {}, set()
    for r in runs.daily_item_sales(spark, data).collect():
        key, age = (r.restaurant_id, r.item_id), (as_of - r.date).days
        if 0 <= age < 91:
            recent.add(key)
        for units, low, high in ((sold, -DAYS, -1), (before, 0, DAYS - 1)):
            if low <= age <= high:
                units[key] = units.get(key, 0) + (r.units or 0)
    assert report.keys() == recent
    error = sum(abs(r.forecasted_quantity - sold.get(k, 0)) for k, r in report.items())
    assert error < sum(abs(before.get(k, 0) - sold.get(k, 0)) for k in report)
    assert sum(r.quantity_lower <= sold.get(k, 0) <= r.quantity_upper for k, r in report.items()) >= 0.9 * len(report)
    for r in report.values():
        total = sum(r.daily_quantity)
        assert len(r.daily_quantity) == DAYS and min(r.daily_quantity) >= 0 and r.forecasted_quantity == math.floor(total + 0.5)
        assert 0 <= r.quantity_lower <= total + 1e-9 and total <= r.quantity_upper + 1e-9 and 0 <= r.confidence_score <= 1 and r.item_name
    assert {r.trend for r in report.values()} == {"increasing", "decreasing", "stable"}


def test_a_lost_extract_shows_as_a_gap_with_its_usual_orders(spark):
    # Made-up orders: two on each weekday, none at weekends, and a lost week; a second restaurant opens last.
    monday = dt.datetime(2025, 3, 3, 12)
    days = [monday + dt.timedelta(days=i) for i in range(28) if i % 7 < 5 and not 7 <= i < 14]
    rows = [(2 * i + k, " Rst-1 " if k else "rst-1", day, 1.0) for i, day in enumerate(days) for k in (0, 1)]
    rows += [rows[0], (900, None, monday, 1.0), (901, "rst-2", monday + dt.timedelta(days=25), 1.0)]
    orders = spark.createDataFrame(rows, "order_id long, restaurant_id string, order_date timestamp, total_amount double")
    gaps = {(r.restaurant_id, r.first_date): r for r in find_order_gaps(orders).collect()}
    assert len(gaps) == 2
    lost = gaps["rst-1", dt.date(2025, 3, 8)]
    assert (lost.last_date, lost.gap_days) == (dt.date(2025, 3, 16), 9) and abs(lost.usual_orders - 5 * 1.5) < 1e-9
    assert gaps["rst-1", dt.date(2025, 3, 22)].usual_orders == 0


def test_every_store_is_answered_from_its_newest_forecasts(spark, data_root):
    data = str(data_root / "odd")
    newest = {}
    for r in runs.latest_forecasts(spark, data).collect():
        newest.setdefault(str(r.store), []).append((r.forecast_date, r.item, r.yhat))
    for response in runs.latest_forecast_response(spark, data).collect():
        rows = newest.pop(response.restaurant_id)
        assert response.total_items_forecasted == len(rows) and response.distinct_items == len({item for _, item, _ in rows})
        assert [(p.forecast_date, p.item_id) for p in response.predictions] == sorted((day, item) for day, item, _ in rows)
    assert not newest


def test_quarantine_counts_kept_and_set_aside_rows(spark, data_root):
    data = str(data_root / "odd")
    bad = runs.quarantine_sales_rows(spark, data, "quarantine_tests").count()
    report = spark.table("quarantine_tests.sales_quarantine_runs").first()
    total = spark.read.parquet(f"{data}/raw_sales_data.parquet").count()
    assert bad > 0 and (report.quarantined_rows, report.valid_rows) == (bad, total - bad)


def test_drift_is_zero_for_equal_values_and_ignores_their_scale(spark):
    from tidecast.operators.drift import feature_drift
    # Made-up values: the same in January and February, others in March.
    rows = [(dt.datetime(2025, month, day), float((day * 7) % 5 + (3 if month == 3 and day > 10 else 0))) for month in (1, 2, 3) for day in range(1, 21)]
    rows += [(dt.datetime(2025, 3, 25), None), (dt.datetime(2025, 3, 26), math.nan), (None, 1.0)]
    features = spark.createDataFrame(rows, "event_timestamp timestamp, lag float")
    once, doubled = ({r.month.month: r for r in feature_drift(features.withColumn("lag", F.col("lag") * scale), ["lag"]).collect()} for scale in (1, 2))
    assert set(once) == {1, 2, 3} and once[1].drift is None and once[1].baseline_missing_share is None
    assert once[2].drift == 0 and 0 < once[3].drift <= 1 and once[3].n == 20 and abs(once[3].missing_share - 2 / 22) < 1e-12
    assert [once[k].drift for k in once] == [doubled[k].drift for k in once]
