"""Surrogate keys and natural-key lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import saved_rows

# Most distinct keys broadcast to prune a large table down to a batch's keys before a
# join. A broadcast passes through the driver, and a load makes dozens of them: at this
# limit one takes about 0.5 MB. Beyond it, or when the batch size is unknown, the join
# shuffles both sides instead.
BROADCAST_KEY_LIMIT = 10_000


def join_side(df: DataFrame, rows: int | None) -> DataFrame:
    """`df` for a join, of which Spark may broadcast it only if its number of `rows` is known to be small.

    Left alone, Spark broadcasts every side that it takes for less than 10 MB, and dozens
    of joins together send far more than that through the driver.
    """
    return df if rows is not None and rows <= BROADCAST_KEY_LIMIT else df.hint("merge")


def restrict_to_keys(big: DataFrame, probe: DataFrame, keys: Sequence[str], probe_rows: int | None) -> DataFrame:
    """Rows of `big` whose `keys` occur in `probe`, when `probe` is known to be small.

    `probe_rows` bounds the number of distinct probe keys (a batch's row count).
    Within `BROADCAST_KEY_LIMIT` the probe keys are broadcast and `big` is
    filtered map-side, so a later join with the batch never shuffles the whole
    of `big`; otherwise `big` is returned unchanged.
    """
    if probe_rows is None or probe_rows > BROADCAST_KEY_LIMIT:
        return big
    present = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        present = present & F.col(k).isNotNull()
    wanted = probe.select(*keys).where(present).distinct()
    return big.join(F.broadcast(wanted), list(keys), "left_semi")


def max_id(df: DataFrame, id_col: str = "id") -> int:
    """Largest assigned id, 0 for an empty table (one value to the driver)."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def append_surrogate_keys(df: DataFrame, order_by: Sequence[str | Column], start: int = 0, id_col: str = "id") -> DataFrame:
    """Number rows start+1, start+2, ... in `order_by` order; equals `row_number()` over that order.

    Spark deals the rows by ranges of the order to its tasks, each sorts its own, and
    the result is saved with each row's place in its range. The ranges' sizes, a
    table of one row for each, then shift these places. No task sees more than its
    range, and a lost one is read again from the saved rows, so ids never change.

    The ordering must be unique.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    sort = {f"_k{i}": key for i, key in enumerate(keys)}
    ranged = df.withColumns(sort).repartitionByRange(*sort).sortWithinPartitions(*sort).drop(*sort)
    # The upper half of this number is the range, the lower one the place in it.
    placed = saved_rows(ranged.withColumn("_in_range", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("_range", F.shiftright("_in_range", 33))
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.col("_in_range") - F.shiftleft("_range", 33)
    return placed.join(F.broadcast(shifts), "_range").withColumn(
        id_col, F.lit(start) + F.col("_before") + place + 1).drop("_in_range", "_range", "_before")


def lookup_surrogate(
    df: DataFrame, dim: DataFrame, on: str | Column, natural_key: str, alias: str, pick: str | None = None,
    id_col: str = "id", probe_rows: int | None = None,
) -> DataFrame:
    """Left-join one surrogate id per natural key onto `df`; never fans out.

    A dimension that has each natural key once is joined as it is, which lets Spark
    split a key that holds many rows of `df`. Where a key can repeat, `pick="min"`
    takes the first id assigned to it and `"max"` the last one (a product listed by
    two restaurants resolves to the later row). Unmatched rows keep a NULL id, for
    the caller to load, hold as pending or reject. With `probe_rows` (a bound on
    `df`'s rows) the dimension is first pruned to the keys `df` asks for, so a
    large dimension is scanned but not shuffled.
    """
    left_key = F.col(on) if isinstance(on, str) else on
    dim = restrict_to_keys(dim, df.select(left_key.alias(natural_key)), [natural_key], probe_rows)
    if pick is None:
        ids = dim.select(F.col(natural_key).alias("_lookup_key"), F.col(id_col).alias(alias))
    else:
        agg = F.min(id_col) if pick == "min" else F.max(id_col)
        ids = dim.groupBy(F.col(natural_key).alias("_lookup_key")).agg(agg.alias(alias))
    return df.join(ids, left_key == ids["_lookup_key"], "left").drop("_lookup_key")


def all_resolved_per_group(resolved: Column, group: Sequence[str]) -> Column:
    """True when every row of the group resolved: one miss rejects the whole group.

    The window is partitioned by the group (an outbox event and its lines), a
    group being small and bounded by the event it came from.
    """
    return F.min(resolved.cast("int")).over(Window.partitionBy(*group)) == 1
