"""Compare a Spark result with a DuckDB statement over the same Parquet tables.

Rows are compared as multisets; doubles are rounded so that the two engines'
last-bit differences in trigonometry do not count.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLE_NAMES = (
    "session_export",
    "backend_orders",
    "visitor_requests",
    "custom_dimension_defs",
    "order_status_codes",
    "events",
    "orders",
)


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from ``TEST_DATA_DIR`` (no default)."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(folder: str, sql: str, tables=TABLE_NAMES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, folder: str, sql: str, digits: int = 6, ordered: bool = False) -> int:
    """Assert that ``df`` and ``sql`` give the same columns and rows; return the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    s_norm = [tuple(_norm(v, digits) for v in r) for r in s_rows]
    d_norm = [tuple(_norm(v, digits) for v in r) for r in d_rows]
    if ordered:
        assert s_norm == d_norm
    else:
        s_count, d_count = Counter(s_norm), Counter(d_norm)
        if s_count != d_count:
            only_s = list((s_count - d_count).items())[:5]
            only_d = list((d_count - s_count).items())[:5]
            raise AssertionError(
                f"rows differ: spark {len(s_rows)}, duckdb {len(d_rows)}; "
                f"only in spark {only_s}; only in duckdb {only_d}"
            )
    return len(s_rows)
