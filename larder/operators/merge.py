"""Set-based merges for tables without MERGE INTO: upsert, insert-if-absent, measure update."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.keys import BROADCAST_KEY_LIMIT, append_surrogate_keys, join_side, max_id, restrict_to_keys


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def reduce_latest(batch: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """One row per key: the one with the greatest `order` (ties: any of them).

    `max_by` aggregates partially on each map task, so a key holding a third of
    the batch is combined before the shuffle.
    """
    keys = _keys(key)
    others = [c for c in batch.columns if c not in keys]
    picked = F.max_by(F.struct(*others), F.col(order)).alias("_row")
    return batch.groupBy(*keys).agg(picked).select(*keys, "_row.*")


def reduce_earliest(batch: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """One row per key: the one with the smallest `order` (ties: any of them)."""
    keys = _keys(key)
    others = [c for c in batch.columns if c not in keys]
    picked = F.min_by(F.struct(*others), F.col(order)).alias("_row")
    return batch.groupBy(*keys).agg(picked).select(*keys, "_row.*")


def _start(target: DataFrame, id_col: str, start: int | None) -> int:
    return max_id(target, id_col) if start is None else start


def _batch_keys(batch: DataFrame, keys: list[str], batch_rows: int | None) -> DataFrame:
    """The batch's keys, broadcast when their number is known to be small."""
    picked = batch.select(*keys)
    if batch_rows is not None and batch_rows <= BROADCAST_KEY_LIMIT:
        return F.broadcast(picked)
    return join_side(picked, batch_rows)


def merge_upsert(
    target: DataFrame, batch: DataFrame, key: str | Sequence[str], id_col: str | None = None,
    batch_rows: int | None = None, start: int | None = None,
) -> DataFrame:
    """New content of `target` after upserting `batch` (one row per key).

    A batch row replaces the target row of its key whole, NULLs included; there
    is no only-if-newer guard. With `id_col`, an existing row keeps its id and a
    new key gets the next id after `start` (default: the target's largest), in
    key order. `batch_rows` bounds the batch: when small, its keys are broadcast
    and the target is only scanned, never shuffled.
    """
    keys = _keys(key)
    cols = target.columns
    kept = target.join(_batch_keys(batch, keys, batch_rows), keys, "left_anti").select(*cols)
    if id_col is None:
        return kept.unionByName(batch.select(*cols))
    known = join_side(restrict_to_keys(target.select(*keys, id_col), batch, keys, batch_rows), batch_rows)
    matched = (batch.drop(id_col) if id_col in batch.columns else batch).join(known, keys, "left")
    old = matched.where(F.col(id_col).isNotNull())
    fresh = matched.where(F.col(id_col).isNull()).drop(id_col)
    new = append_surrogate_keys(fresh, keys, _start(target, id_col, start), id_col)
    return kept.unionByName(old.select(*cols)).unionByName(new.select(*cols))


def merge_insert_if_absent(
    target: DataFrame, batch: DataFrame, key: str | Sequence[str], id_col: str | None = None,
    id_order: Sequence[str] | None = None, batch_rows: int | None = None,
    restrict_on: Sequence[str] | None = None, start: int | None = None,
) -> DataFrame:
    """Rows of `batch` (one per key) whose key the target lacks: the rows to append.

    Known keys are ignored, so the first row written wins and a replay adds
    nothing. With `id_col`, the new rows get ids after `start` (default: the
    target's largest), in `id_order` (default: the key). `batch_rows` bounds
    the number of distinct `restrict_on` values (default: the key) in the batch;
    when small, the target's keys are pruned to them map-side before the anti-join.
    """
    keys = _keys(key)
    known = join_side(restrict_to_keys(target.select(*keys), batch, list(restrict_on or keys), batch_rows), batch_rows)
    fresh = batch.join(known, keys, "left_anti").select(*batch.columns)
    if id_col is None:
        return fresh
    return append_surrogate_keys(fresh, list(id_order or keys), _start(target, id_col, start), id_col)


def merge_update_measures(
    target: DataFrame, result: DataFrame, key: Sequence[str], measures: Sequence[str], id_col: str = "id",
    start: int | None = None, recomputed: DataFrame | None = None,
) -> DataFrame:
    """New content of a mart after merging a recomputed `result` on its business key.

    A key in both keeps its id and descriptive columns (a name stays as first
    written) and takes the new measures; a key only in the target is kept; a key
    only in the result is inserted with the next id. `recomputed` names the keys
    that were computed anew: one of them that `result` lacks no longer belongs
    in the mart and is removed.
    """
    keys = list(key)
    cols = target.columns
    fresh = result.select(*keys, *measures)
    updated = target.drop(*measures).join(join_side(fresh, None), keys, "inner")
    kept = target.join(join_side(fresh.select(*keys), None), keys, "left_anti").select(*cols)
    if recomputed is not None:
        kept = kept.join(join_side(recomputed.select(*keys), None), keys, "left_anti")
    inserted = result.join(join_side(target.select(*keys), None), keys, "left_anti").select(*result.columns)
    if id_col in inserted.columns:
        inserted = inserted.drop(id_col)
    inserted = append_surrogate_keys(inserted, keys, _start(target, id_col, start), id_col)
    return kept.unionByName(updated.select(*cols)).unionByName(inserted.select(*cols))
