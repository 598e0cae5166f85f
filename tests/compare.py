"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

from tests.conftest import TABLES


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def _same(a: tuple, b: tuple) -> bool:
    """Equal values, floats up to the order in which they were summed."""
    return all(math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-9) if isinstance(x, float) and isinstance(y, float) else x == y
               for x, y in zip(a, b, strict=True))


def assert_same_rows(spark_df, con, sql: str) -> None:
    rel = con.sql(sql)
    want_cols = [c for c in rel.columns]
    assert spark_df.columns == want_cols, (spark_df.columns, want_cols)
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(rel.fetchall())
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if not _same(g, w)]
    assert not diff, diff[:5]
