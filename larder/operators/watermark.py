"""High-water marks: the next cursor of an incremental read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def batch_extent(df: DataFrame, col: str) -> tuple[object, int]:
    """(largest value, row count) of a batch in one aggregate; only two values reach the driver."""
    row = df.agg(F.max(col).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    return row["hi"], int(row["n"])


def next_cursor(previous, largest):
    """The largest value read, or the previous cursor if the batch was empty."""
    if largest is None:
        return previous
    if previous is None:
        return largest
    return max(previous, largest)


def high_water_marks(df: DataFrame, group: str, col: str, previous) -> DataFrame:
    """Per group: next cursor = greatest `col` past `previous` (else `previous`), and rows read."""
    past = df.where(F.col(col) > F.lit(previous))
    return past.groupBy(group).agg(F.max(col).alias("next_cursor"), F.count(F.lit(1)).alias("rows_read"))
