"""Point-in-time lookup and demand features against brute-force versions."""

import datetime as dt

import pytest

from tidecast.operators.features import features_as_of, parse_event_time


def ts(s):
    return dt.datetime.fromisoformat(s)


def brute_as_of(entities, features, ttl=365):
    out = []
    for r, i, t in entities:
        cands = [f for f in features if f[0] == r and f[1] == i and f[2] is not None
                 and t - dt.timedelta(days=ttl) <= f[2] <= t]
        if not cands:
            out.append((r, i, t, None, None))
            continue
        latest = max(c[2] for c in cands)
        same = [c for c in cands if c[2] == latest]
        key = lambda c: (c[3] is not None, c[3] if c[3] is not None else 0, c[4] is not None, c[4] if c[4] is not None else 0)
        best = max(same, key=key)
        out.append((r, i, t, best[3], best[4]))
    return sorted(out, key=repr)


def test_as_of_lookup_edges(spark):
    feats = [
        ("a", "x", ts("2024-01-10 12:00:00"), 1.0, 10.0),
        ("a", "x", ts("2024-01-10 12:00:00"), 2.0, 5.0),     # same time: greater lag_1 wins
        ("a", "x", ts("2024-01-10 12:00:00"), None, 99.0),
        ("a", "x", ts("2024-03-01 00:00:00"), 3.0, 3.0),
        ("b", "x", ts("2023-01-01 00:00:00"), 4.0, 4.0),
        ("b", "y", ts("2024-06-01 08:00:00"), 5.0, None),
    ]
    ents = [
        ("a", "x", ts("2024-01-10 12:00:00")),   # exactly at the feature time
        ("a", "x", ts("2024-01-10 11:59:59")),   # just before: nothing
        ("a", "x", ts("2024-02-15 00:00:00")),   # carried from an earlier day
        ("a", "x", ts("2024-03-01 00:00:00")),
        ("a", "x", ts("2024-03-01 00:00:00")),   # repeated entity row
        ("b", "x", ts("2024-01-01 00:00:00")),   # exactly 365 days old
        ("b", "x", ts("2024-01-01 00:00:01")),   # 365 days and a second: too old
        ("b", "y", ts("2024-06-01 07:00:00")),   # feature in the future
        ("c", "z", ts("2024-06-01 07:00:00")),   # unknown key
    ]
    fdf = spark.createDataFrame(feats, "restaurant_id string, item_id string, event_timestamp timestamp, "
                                       "demand_lag_1 float, demand_lag_7 float")
    edf = spark.createDataFrame(ents, "restaurant_id string, item_id string, event_timestamp timestamp")
    got = sorted([tuple(r) for r in features_as_of(edf, fdf).collect()], key=repr)
    assert got == brute_as_of(ents, feats)


def test_as_of_lookup_on_odd_tables_matches_brute_force(spark, data_root):
    from tidecast import runs

    d = str(data_root / "odd")
    got = sorted([tuple(r) for r in runs.features_as_of(spark, d).collect()], key=repr)
    feats = [(r.restaurant_id, r.item_id, r.event_timestamp, r.demand_lag_1, r.demand_lag_7)
             for r in runs._parsed_features(spark, d).collect()]
    ents = [(r.restaurant_id, r.item_id, r.event_timestamp)
            for r in spark.read.parquet(f"{d}/entity_rows.parquet").collect()]
    want = brute_as_of(ents, feats)
    assert len(got) == len(ents)
    assert got == want


@pytest.mark.parametrize("text,expected", [
    ("2024-01-02 03:04:05", ts("2024-01-02 03:04:05")),
    ("2024-01-02T03:04:05", ts("2024-01-02 03:04:05")),
    ("2024-01-02T03:04:05Z", ts("2024-01-02 03:04:05")),
    ("2024-01-02 03:04:05Z", ts("2024-01-02 03:04:05")),
    ("2024-13-02 03:04:05", None),
    ("2024-01-02 25:04:05", None),
    ("yesterday", None),
    (None, None),
])
def test_event_time_forms(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_event_time(df.s).alias("t")).first().t == expected


def test_feature_file_reads_csv_with_declared_schema(spark, tmp_path):
    from tidecast.sources.feature_file import read_feature_file
    # Made-up feature rows for the test.
    text = ("restaurant_id,item_id,order_date,demand_lag_1,demand_lag_7,demand_rolling_mean_7,"
            "demand_rolling_std_7,item_avg_quantity,restaurant_avg_revenue,day_of_week,is_weekend\n"
            "rst-1,itm-1,2024-01-02T03:04:05Z,1.5,,3,NaN,4,100,1,0\n")
    path = tmp_path / "f.csv"
    path.write_text(text)
    df = read_feature_file(spark, str(path), "csv")
    r = df.first()
    assert df.schema["demand_lag_1"].dataType.simpleString() == "float"
    assert r.demand_lag_1 == 1.5 and r.demand_lag_7 is None and r.day_of_week == 1
