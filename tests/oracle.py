"""Run a reference SQL statement in DuckDB over the landed tables and compare with Spark."""

from __future__ import annotations

import decimal
from collections import Counter

import duckdb

from larder.sources.tables import SOURCE_SCHEMAS


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    return value


def assert_same_rows(df, con, sql: str) -> None:
    """Equal as multisets of rows, with the same column names in the same order."""
    rel = con.sql(sql)
    assert df.columns == rel.columns
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"
