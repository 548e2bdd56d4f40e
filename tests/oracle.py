"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

FEED_TABLES = (
    "circuits",
    "constructors",
    "drivers",
    "races",
    "results",
    "result_amendments",
    "qualifying",
    "pit_stops",
    "lap_times",
    "status",
    "sprint_results",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEED_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is None else "", x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, sql_rows, ordered_by=None):
    """Same multiset of rows. ``ordered_by`` lists column positions whose
    sequence must also agree (ties may come in any order)."""
    assert len(spark_rows) == len(sql_rows), (len(spark_rows), len(sql_rows))
    a = sorted(spark_rows, key=_key)
    b = sorted(sql_rows, key=_key)
    for x, y in zip(a, b):
        assert x == y, (x, y)
    if ordered_by:
        sa = [tuple(r[i] for i in ordered_by) for r in spark_rows]
        sb = [tuple(r[i] for i in ordered_by) for r in sql_rows]
        assert sa == sb
