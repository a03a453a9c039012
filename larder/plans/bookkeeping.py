"""Quarantine and pending tables shared by the staging and model jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder import schemas as S
from larder.functions.times import ntz
from larder.operators.keys import join_side
from larder.operators.merge import merge_insert_if_absent
from larder.store import Warehouse

QUARANTINE = "quarantine"
PENDING = "pending"
# Targets whose records can wait for a parent; each keeps its own pending table,
# so builders running side by side never rewrite each other's rows.
PENDING_TARGETS = ("dm_orders", "fct_product_sales", "dm_deliveries")


def _pending_table(target: str) -> str:
    return f"{PENDING}_{target}"


def quarantine(wh: Warehouse, rejected: DataFrame, known_empty: bool = False) -> None:
    """Append (target, record_id, reason) rows not yet quarantined; a replay adds none."""
    if known_empty:
        return
    rows = rejected.select("target", F.col("record_id").cast("string"), "reason")
    rows = rows.groupBy("target", "record_id").agg(F.min("reason").alias("reason"))
    wh.append(QUARANTINE, merge_insert_if_absent(wh.table(QUARANTINE, S.QUARANTINE), rows, ["target", "record_id"]))


def judge_again(wh: Warehouse, targets: Sequence[str], records: DataFrame) -> None:
    """Take records (record_id) of `targets` out of quarantine, so that their builders judge them anew."""
    held = wh.table(QUARANTINE, S.QUARANTINE)
    mine = F.col("target").isin(*targets)
    named = join_side(records.select("record_id"), None)
    again = held.where(mine).join(named, "record_id", "left_semi")
    if not again.isEmpty():
        rest = held.where(mine).join(named, "record_id", "left_anti").select(*S.QUARANTINE.names)
        wh.replace(QUARANTINE, held.where(~mine).unionByName(rest))


def pending_of(wh: Warehouse, target: str) -> DataFrame:
    """(record_id, missing) rows held back for `target`."""
    return wh.table(_pending_table(target), S.PENDING).select("record_id", "missing")


def waiting_records(wh: Warehouse) -> DataFrame:
    """Every record held back for a parent, with how long and for how many runs."""
    parts = [wh.table(_pending_table(t), S.PENDING) for t in PENDING_TARGETS]
    return reduce(DataFrame.unionByName, parts)


def all_pending(wh: Warehouse) -> DataFrame:
    """(target, record_id, missing) of every record held back for a parent."""
    return waiting_records(wh).select("target", "record_id", "missing")


def replace_pending(wh: Warehouse, target: str, held: DataFrame) -> None:
    """Make `held` (record_id, missing) the pending set of `target`; other targets stay.

    Records that resolved this run drop out; those still waiting are retried on
    every later run, so a cursor moving past them never loses them. If the warehouse
    knows the run's time, each row also counts the runs it has waited for its parent;
    a run that is repeated counts once.
    """
    before = wh.table(_pending_table(target), S.PENDING)
    now = held.select(F.lit(target).alias("target"), F.col("record_id").cast("string"), "missing").distinct()
    run = F.lit(None).cast("timestamp_ntz") if wh.run_time is None else ntz(wh.run_time)
    waited = now.join(join_side(before.drop("target"), None), ["record_id", "missing"], "left")
    counts = run.isNotNull() & (F.col("last_run").isNull() | (run > F.col("last_run")))
    now = waited.select(
        "target", "record_id", "missing", F.coalesce("waiting_since", run).alias("waiting_since"),
        (F.coalesce("runs", F.lit(0)) + counts.cast("int")).alias("runs"), F.coalesce(run, "last_run").alias("last_run")).persist()
    if not (now.exceptAll(before).isEmpty() and before.exceptAll(now).isEmpty()):
        wh.replace(_pending_table(target), now)
    now.unpersist()
