"""Incremental reads: rows past a cursor, optionally bounded to a batch size.

Filters are plain column predicates, so they reach the Parquet scan (or a JDBC
query) as pushed filters and row-group statistics skip old data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.times import ntz


def _lit(value):
    import datetime as dt

    return ntz(value) if isinstance(value, dt.datetime) else F.lit(value)


def bounded_batch(df: DataFrame, order_col: str, cursor, limit: int | None) -> DataFrame:
    """Rows with cursor < order_col <= b, where b is the `limit`-th value in order.

    Rows tied with the last one are all kept, so a strict `>` cursor on the next
    run cannot skip a tie; the batch may exceed `limit`. The bound comes from a
    distributed top-k (`TakeOrderedAndProject`): each task keeps its `limit`
    smallest values and only those are merged. `limit=None` reads everything.
    """
    past = df.where(F.col(order_col) > _lit(cursor))
    if limit is None:
        return past
    bound = past.select(order_col).orderBy(order_col).limit(limit).agg(F.max(order_col)).first()[0]
    if bound is None:
        return past.limit(0)
    return past.where(F.col(order_col) <= _lit(bound))


def scan_id_cursor(df: DataFrame, cursor: int, limit: int | None = None, id_col: str = "id") -> DataFrame:
    """Relational rows with id above the cursor, up to `limit` of them (ids are unique)."""
    return bounded_batch(df, id_col, cursor, limit)


def scan_ts_cursor(df: DataFrame, cursor, limit: int | None = None, ts_col: str = "update_ts") -> DataFrame:
    """Document versions changed strictly after the cursor, oldest first up to `limit` (ties kept)."""
    return bounded_batch(df, ts_col, cursor, limit)


def scan_staged_delta(staged: DataFrame, cursor: int, id_col: str = "id") -> DataFrame:
    """Staged rows added after a staging id: every one, no order, no limit."""
    return staged.where(F.col(id_col) > F.lit(cursor))


def scan_typed_events(outbox: DataFrame, event_type: str, cursor: int) -> DataFrame:
    """Outbox rows of one type (exact text) past an id cursor; payloads are not inspected."""
    return outbox.where((F.col("event_type") == F.lit(event_type)) & (F.col("id") > F.lit(cursor)))


def read_in_batches(df: DataFrame, id_col: str, limit: int, first_cursor: int = -1, calls: int = 1) -> DataFrame:
    """The batch returned by the `calls`-th successive call, each moving the cursor to its largest id."""
    cursor = first_cursor
    batch = df.limit(0)
    for _ in range(calls):
        batch = scan_id_cursor(df, cursor, limit, id_col)
        hi = batch.agg(F.max(id_col)).first()[0]
        if hi is None:
            return df.limit(0)
        cursor = hi
    return batch
