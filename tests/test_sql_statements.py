"""Each job with an SQL statement returns the same rows as the SQL run in DuckDB,
on the sf0.01 tables and on the copy with nulls, repeats and repeated keys."""

import pytest

from rowcompare import duckdb_rows, rows_equal
from tidecast import runs
from tidecast.statements import available, read_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_its_sql_statement(spark, data_root, folder, name):
    data_dir = data_root / folder
    df = getattr(runs, name)(spark, str(data_dir))
    got = [tuple(r) for r in df.collect()]
    want = duckdb_rows(data_dir, read_sql(name))
    ok, a, b = rows_equal(got, want)
    if not ok:
        missing = [r for r in b if r not in set(a)][:5]
        extra = [r for r in a if r not in set(b)][:5]
        pytest.fail(f"{name}: {len(a)} rows vs {len(b)}; extra {extra}; missing {missing}")
