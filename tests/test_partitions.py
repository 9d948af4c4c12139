"""Jobs over large tables split their work by the number of rows, so that a task's memory doesn't grow."""

import datetime as dt

import pytest

from tidecast import session
from tidecast.operators import features as FT
from tidecast.operators import orders as OR


@pytest.fixture
def order_tables(spark, monkeypatch):
    # Made-up orders for the test: 400 of them with two lines each, 50 rows a partition.
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 50)
    day = dt.datetime(2024, 5, 1, 12)
    orders = spark.createDataFrame([(i, f"r{i % 20}", day + dt.timedelta(days=i % 9), 10.0) for i in range(400)],
                                   "order_id bigint, restaurant_id string, order_date timestamp, total_amount double")
    items = spark.createDataFrame([(i, f"i{k}", f"Dish {k}", 2, 5.0) for i in range(400) for k in range(2)],
                                  "order_id bigint, item_id string, item_name string, quantity int, unit_price double")
    return orders, items


@pytest.mark.parametrize("job", [OR.daily_item_sales, OR.zero_filled_daily_sales, FT.demand_lags, FT.demand_rolling_stats])
def test_series_are_spread_by_the_number_of_rows(order_tables, job):
    assert job(*order_tables).rdd.getNumPartitions() == 1200 // 50


def _shuffles_by_rows(df, partitions):
    return df._jdf.queryExecution().executedPlan().toString().count(f", {partitions}), REPARTITION_BY_NUM")


def test_menu_lines_meet_their_orders_by_the_number_of_rows(order_tables):
    assert _shuffles_by_rows(OR.menu_catalog(*order_tables), 1200 // 50) == 2


def test_features_are_joined_by_the_number_of_rows(order_tables):
    feats = FT.build_demand_features(*order_tables, materialize=True)
    assert feats.rdd.getNumPartitions() == 1200 // 50


def test_an_order_with_two_lines_of_an_item_counts_once(spark):
    # Made-up orders for the test; the second is delivered twice.
    at = dt.datetime(2024, 5, 1, 12)
    orders = spark.createDataFrame([(1, "r", at, 1.0), (2, " R", at, 1.0), (2, " R", at, 1.0)],
                                   "order_id bigint, restaurant_id string, order_date timestamp, total_amount double")
    items = spark.createDataFrame([(1, "i", 2), (1, "i", 3), (2, "i", None), (2, "j", None)], "order_id bigint, item_id string, quantity int")
    got = {r.item_id: (r.units, r.lines, r.orders) for r in OR.daily_item_sales(orders, items).collect()}
    assert got == {"i": (5, 3, 2), "j": (None, 1, 1)}
