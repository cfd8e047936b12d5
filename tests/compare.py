"""Multiset comparison of a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("kpi_monthly", "account_service", "column_roles", "line_terminations")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) - (v.utcoffset() or v.utcoffset())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, folder: str, sql: str, check_names: bool = True) -> int:
    """Assert the Spark DataFrame and the SQL return the same rows (as multisets); return the count."""
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(folder, sql)
    if check_names:
        assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    a = Counter(tuple(_norm(v) for v in r) for r in srows)
    b = Counter(tuple(_norm(v) for v in r) for r in drows)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(srows)} vs sql {len(drows)}\nonly spark: {only_s}\nonly sql: {only_d}"
        )
    return len(srows)
