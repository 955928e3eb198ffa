"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["arrival_lines", "trips", "daily_stats", "terminals", "companies", "subregions",
          "cities", "vehicle_classes"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(spark_df, con, sql: str, ordered: bool = False):
    cols, expected = rows_of_duck(con, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = rows_of_spark(spark_df)
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    assert len(got) == len(expected), (len(got), len(expected))
    bad = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not bad, bad[:5]
