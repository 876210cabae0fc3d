"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of `tables_dir` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df: DataFrame, columns: list[str] | None = None) -> list[tuple]:
    cols = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=_key)


def rows_of_duck(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str] | None = None) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in (columns or names)]
    rows = [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]
    return names, sorted(rows, key=_key)


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, ignore: tuple[str, ...] = ()) -> None:
    cols = [c for c in df.columns if c not in ignore]
    names, expected = rows_of_duck(con, sql, cols)
    assert [c for c in names if c not in ignore] == cols, (names, df.columns)
    got = rows_of_spark(df, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    bad = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not bad, bad[:3]
