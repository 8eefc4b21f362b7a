"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ["products", "lookups", "requests", "logins", "order_requests", "single_order_requests",
          "calls", "order_log_files", "routes", "part"]


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> Counter:
    """Rows as a multiset, floats rounded for display and grouping only."""
    return Counter(tuple(round(v, 6) if isinstance(v, float) else _norm(v) for v in r) for r in rows)


def _split(row):
    exact = tuple(None if isinstance(v, float) else _norm(v) for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def assert_same_rows(spark_rows, oracle_rows, rel=1e-9, abs_tol=1e-6):
    """Same multiset of rows; float fields may differ by rounding of sums."""
    def grouped(rows):
        groups: dict = {}
        for r in rows:
            exact, floats = _split(r)
            groups.setdefault(exact, []).append(floats)
        return {k: sorted(v) for k, v in groups.items()}

    a, b = grouped(spark_rows), grouped(oracle_rows)
    missing = [k for k in b if k not in a or len(a[k]) != len(b[k])]
    extra = [k for k in a if k not in b]
    assert not missing and not extra, f"missing {missing[:5]} extra {extra[:5]}"
    for k in a:
        for fa, fb in zip(a[k], b[k]):
            assert all(math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol) for x, y in zip(fa, fb)), (k, fa, fb)
