"""Comparing a Spark job's result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb


def duckdb_for(folder: str, tables) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows, places: int = 6) -> list:
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=repr)


def compare(spark_df, con, sql: str, places: int = 6) -> tuple[list, list]:
    """(only in Spark, only in DuckDB) after normalising floats to ``places`` decimals."""
    got = normalized([tuple(r) for r in spark_df.collect()], places)
    want = normalized(con.execute(sql).fetchall(), places)
    from collections import Counter

    g, w = Counter(got), Counter(want)
    return sorted((g - w).elements(), key=repr), sorted((w - g).elements(), key=repr)
