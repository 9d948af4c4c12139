"""Comparing Spark results with DuckDB results as multisets of rows."""

import math
from pathlib import Path


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(x, y, rel, abs_tol):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, rel, abs_tol) for p, q in zip(x, y))
    return x == y


def rows_equal(left, right, rel=1e-9, abs_tol=1e-6):
    """Compare two row collections as multisets; floats within a tolerance."""
    a = [tuple(_norm(x, 12) for x in r) for r in left]
    b = [tuple(_norm(x, 12) for x in r) for r in right]
    key = lambda r: (repr(tuple(x for x in r if not isinstance(x, float))),
                     repr(tuple(round(x, 2) for x in r if isinstance(x, float))))
    a.sort(key=key)
    b.sort(key=key)
    ok = len(a) == len(b) and all(_close(p, q, rel, abs_tol) for p, q in zip(a, b))
    return ok, a, b


def duckdb_rows(data_dir, sql):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in Path(data_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()
