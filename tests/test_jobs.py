"""Edge cases of the sales, forecast and lookup jobs on small hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidecast.functions.model_terms import floor_at_zero
from tidecast.operators import sales as S

D0 = dt.date(2025, 1, 1)
SALES_DDL = "date timestamp, store int, item int, sales bigint"


def day(i):
    return dt.datetime.combine(D0 + dt.timedelta(days=i), dt.time())


def panel(spark, rows):
    return spark.createDataFrame(rows, SALES_DDL)


def test_gate_counts_rows_before_de_duplication(spark):
    rows = [(day(i), 1, 1, 10) for i in range(89)]                      # 89 rows: skipped
    rows += [(day(i), 1, 2, 10) for i in range(90)]                     # 90 rows: kept
    rows += [(day(i), 1, 3, 10) for i in range(89)] + [(day(0), 1, 3, 12)]  # 90 rows, 89 dates: kept
    rows += [(day(0), 1, 4, 5), (day(89), 1, 4, 5)]                     # span 90 days, 2 rows
    sales = S.conform_sales(panel(spark, rows))
    got = {(r.store, r.item): r.record_count for r in S.eligible_series(sales).collect()}
    assert got == {(1, 2): 90, (1, 3): 90}
    series = S.training_series(sales).where("item = 3").collect()
    assert len(series) == 89 and min(r.y for r in series if r.ds == D0) == 10
    cov = {(r.store, r.item): r.sufficient for r in S.series_coverage(sales).collect()}
    assert cov[(1, 4)] is True and cov[(1, 1)] is False


def test_quarantine_and_report_keep_nulls(spark):
    rows = [(day(0), None, 1, 3), (day(0), 1, None, 3), (day(0), 1, 1, None), (day(1), 1, 1, 4), (day(1), 1, 1, 4)]
    sales = S.conform_sales(panel(spark, rows))
    q = sorted(r.reason for r in S.quarantine_sales_rows(sales).collect())
    assert q == ["null item", "null sales", "null store"]
    from tidecast.operators.quality import sales_quality_report
    rep = sales_quality_report(sales).first()
    assert rep.total_records == 5 and rep.distinct_stores == 2 and rep.sales_completeness == pytest.approx(0.8)
    empty = sales_quality_report(sales.limit(0)).first()
    assert empty.total_records == 0 and empty.sales_completeness is None


def test_floor_at_zero(spark):
    df = spark.createDataFrame([(-3.0,), (float("nan"),), (None,), (2.5,)], "x double")
    assert [r.y for r in df.select(floor_at_zero(F.col("x")).alias("y")).collect()] == [0.0, 0.0, None, 2.5]


def _noisy_series(store, item, level, n=100, end_shift=0):
    import random
    rnd = random.Random(store * 100 + item)
    return [(day(i + end_shift), store, item, int(level + 10 * ((i % 7) >= 5) + rnd.gauss(0, 3))) for i in range(n)]


def test_generated_panel_is_complete_and_partition_free(spark):
    from tidecast.sources.synthetic import generate_sales
    a = generate_sales(spark, 20, 20, "2025-04-27", "2025-07-26")
    rows = a.collect()
    assert len(rows) == 36_400
    assert all(r.sales >= 0 for r in rows)
    mean = sum(r.sales for r in rows) / len(rows)
    assert 80 < mean < 160
    b = generate_sales(spark, 20, 20, "2025-04-27", "2025-07-26").repartition(13)
    assert sorted(tuple(r) for r in b.collect()) == sorted(tuple(r) for r in rows)


def test_top_k_per_group_is_exact_with_a_hot_and_a_null_group(spark):
    import random
    from tidecast.operators.topk import top_k_per_group
    rnd = random.Random(3)
    rows = [("hot", rnd.randint(0, 10_000), i) for i in range(5000)]
    rows += [(None, rnd.randint(0, 100), i) for i in range(30)] + [("small", 7, 1), ("small", 3, 2)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = {}
    for r in top_k_per_group(df, ["g"], ["v", "id"], 5, salt_buckets=16).collect():
        got.setdefault(r.g, []).append((r.v, r.id))
    want = {}
    for g, v, i in sorted(rows, key=lambda x: (str(x[0]), x[1], x[2])):
        if len(want.setdefault(g, [])) < 5:
            want[g].append((v, i))
    assert {g: sorted(x) for g, x in got.items()} == want


def test_order_extraction_bounds_are_inclusive(spark):
    from tidecast.operators.orders import extract_order_lines
    end = dt.datetime(2025, 1, 31, 23, 59, 59)
    orders = spark.createDataFrame(
        [(1, "rst-a", 7, end, 10.0), (2, "rst-a", 7, end + dt.timedelta(seconds=1), 5.0),
         (3, "rst-b", None, dt.datetime(2025, 1, 1), None), (3, "rst-b", None, dt.datetime(2025, 1, 1), None)],
        "order_id bigint, restaurant_id string, customer_id bigint, order_date timestamp, total_amount double")
    items = spark.createDataFrame([(1, "itm-1", "Soup", 2, 3.5), (2, "itm-1", "Soup", 1, 3.5),
                                   (3, "itm-2", "Tea", 1, 1.0), (9, "itm-3", "Pie", 1, 2.0)],
                                  "order_id bigint, item_id string, item_name string, quantity bigint, unit_price double")
    got = extract_order_lines(orders, items, "2025-01-01 00:00:00", end).collect()
    assert sorted(r.order_id for r in got) == [1, 3, 3]          # copies repeat, orphan line absent
    assert [r.order_date for r in got] == sorted(r.order_date for r in got)


def test_holiday_and_weekend_lifts(spark):
    from tidecast.functions.dates import demand_effect_columns
    days = [dt.date(2024, 12, 15), dt.date(2024, 12, 16), dt.date(2024, 12, 25), dt.date(2024, 11, 24),
            dt.date(2024, 7, 4), dt.date(2025, 1, 1), dt.date(2024, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "date date")
    rows = df.select("date", *demand_effect_columns(F.col("date"), F.lit(days[0]))).collect()
    got = {r.date: r.holiday for r in rows}
    assert [got[d] for d in days] == [0, 25, 50, 50, 50, 50, 25]
    weekend = {r.date: r.weekend for r in rows}
    assert weekend[dt.date(2024, 12, 15)] == 15 and weekend[dt.date(2024, 12, 16)] == 0
