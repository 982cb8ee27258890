"""Helpers shared by the tests: DuckDB views over the test tables, and comparing rows.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os

import pytest

TABLES = ("loan_book", "loan_csv_lines", "loan_status_events", "exposure_inputs", "bureau_scores")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duck(tables_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    import datetime as dt
    import decimal
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def _key(x):
    if isinstance(x, float):
        x = float(f"{x:.9g}")
    return (x is None, str(type(x)), x if x is not None else 0)


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple(_key(x) for x in r))


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int):
        return math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False):
    """The Spark result equals the DuckDB result, as multisets (or in order)."""
    got_raw = [tuple(r) for r in spark_df.collect()]
    res = con.execute(sql)
    want_raw = res.fetchall()
    assert [c.lower() for c in spark_df.columns] == [d[0].lower() for d in res.description]
    if ordered:
        got = [tuple(_norm(v) for v in r) for r in got_raw]
        want = [tuple(_norm(v) for v in r) for r in want_raw]
    else:
        got, want = rows_of(got_raw), rows_of(want_raw)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(same_value(a, b) for a, b in zip(g, w)), f"{g} != {w}"
