"""Row and key constraints, checked set-wise instead of by a database."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_null_rule(field: Column | str, name: str) -> tuple[str, Column]:
    col = F.col(field) if isinstance(field, str) else field
    return (name, col.isNotNull())


def check_rule(condition: Column, name: str) -> tuple[str, Column]:
    """A CHECK rule: it passes when the condition is true or NULL, as in SQL."""
    return (name, F.coalesce(condition, F.lit(True)))


def violations(rules: Sequence[tuple[str, Column]]) -> Column:
    """Sorted array of the names of broken rules (empty when none is broken)."""
    flagged = F.array(*[F.when(~ok, F.lit(name)) for name, ok in rules])
    return F.array_sort(F.array_compact(flagged))


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys that occur more than once (a broken primary or unique key)."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows whose foreign key matches no parent key (a broken foreign key)."""
    parents = parent.select(F.col(parent_key).alias("_pk")).distinct()
    return child.join(parents, F.col(child_key) == F.col("_pk"), "left_anti")
