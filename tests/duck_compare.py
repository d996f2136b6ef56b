"""Comparison of Spark results with DuckDB reference SQL over the raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os

RAW_TABLES = [
    "sensor_files",
    "sensor_readings",
    "gas_snapshots",
    "gas_responses",
    "source_objects",
    "landed_objects",
    "sql_requests",
]


def duck(root: str):
    """A DuckDB connection with the raw tables of ``root`` as views, zone UTC."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 9))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", round(float(v), 9))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    return ("s", str(v))


def normalized_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, duck_sql: str, root: str, columns: list[str] | None = None):
    """Spark result equals DuckDB's as a multiset of rows (column order as Spark's)."""
    con = duck(root)
    rel = con.sql(duck_sql)
    names = columns or spark_df.columns
    expected = rel.fetchall()
    got = spark_rows(spark_df.select(*names))
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    a, b = normalized_rows(got), normalized_rows(expected)
    if a != b:
        diff = [(x, y) for x, y in zip(a, b) if x != y][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
