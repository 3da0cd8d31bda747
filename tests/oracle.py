"""Compare a Spark result with the same question answered by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import Row

def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in sorted(Path(folder).glob("*.parquet")):
        if path.is_file():
            con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    con.close()
    return cols, rows


def assert_same(df, folder: str, sql: str):
    """Same column names and the same multiset of rows."""
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    got = Counter(norm(tuple(r)) for r in df.collect())
    want = Counter(norm(tuple(r)) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows absent, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}")
