"""Marts after corrections: days that fail and recover, and deliveries fetched again with new values."""

from __future__ import annotations

import dataclasses
import datetime as dt
import shutil

import pytest

from larder import schemas as S
from larder.plans import marts as MT
from larder.plans import model as M
from larder.plans import staging as stg
from larder.plans.pipeline import fresh_warehouse, run_warehouse
from larder.store import RunInterrupted, Warehouse
from larder.streaming import jobs as ST

from frames import rows
from golden import delivery, event, golden_sources

DAY = dt.datetime(2022, 6, 1, 10)


@pytest.fixture(scope="module")
def loaded(spark):
    """A warehouse with everything loaded but deliveries; tests work on branches of it."""
    src = golden_sources(spark, with_late_user=True)
    return run_warehouse(fresh_warehouse(spark, "refresh-base"),
                         dataclasses.replace(src, delivery_feed=src.delivery_feed.limit(0)))


def branch(wh, label):
    """A warehouse that starts from the committed state of `wh` and leaves it as it is."""
    other = fresh_warehouse(wh.spark, label)
    shutil.copytree(f"{wh.root}/_state".removeprefix("file:"), f"{other.root}/_state".removeprefix("file:"))
    return Warehouse(wh.spark, other.root)


def settle_events(wh, *events):
    """One run of the sales side of the warehouse over new outbox events."""
    stg.stage_outbox(wh, wh.spark.createDataFrame(list(events), S.OUTBOX))
    M.build_product_sales(wh)
    MT.refresh_settlement(wh)


def held_out(wh):
    return [(r["mart"], r["record_id"]) for r in rows(MT.mart_rejects(wh))]


def days(wh):
    return {(r["restaurant_id"], r["settlement_date"]) for r in rows(wh.table(MT.SETTLEMENT, S.SETTLEMENT))}


def test_day_leaves_the_mart_while_negative_and_returns_when_it_recovers(loaded):
    wh = branch(loaded, "recovering-day")
    day = ("2", DAY.date())
    assert day in days(wh) and held_out(wh) == []

    # More bonus paid than sold: the restaurant's reward turns negative.
    loss = event(8, "o4", DAY, [("p3", 1, "10.00", "3000.00", "0")])
    wh.interrupt_before_cursor = {MT.WF_SETTLEMENT}
    with pytest.raises(RunInterrupted):
        settle_events(wh, loss)
    wh = Warehouse(wh.spark, wh.root)
    settle_events(wh, loss)
    assert day not in days(wh)
    assert held_out(wh) == [(MT.SETTLEMENT, "2/2022-06-01")]      # once, though the refresh ran twice
    assert rows(wh.table(MT.SETTLEMENT, S.SETTLEMENT).drop("id")) == rows(MT.settlement_from_model(wh))

    settle_events(wh, event(9, "o4", DAY, [("p3", 25, "10000.00", "0", "0")]))
    assert day in days(wh) and held_out(wh) == []
    assert rows(wh.table(MT.SETTLEMENT, S.SETTLEMENT).drop("id")) == rows(MT.settlement_from_model(wh))


def test_ledger_stream_does_not_depend_on_batches_or_their_order(spark, loaded):
    old = golden_sources(spark, with_late_user=True).delivery_feed
    later = dt.datetime(2022, 6, 5, 0, 10)
    # d6 comes again with a higher rating; d3, the only delivery of c1 in June, turns out to be c3's.
    new = spark.createDataFrame([
        delivery("d6", "c3", "o7", dt.datetime(2022, 6, 2, 9), "2022-06-02 09:40:00", 5, "2500.00", "10.00", later),
        delivery("d3", "c3", "o4", DAY, "2022-06-01 10:40:00", 3, "1200.00", "50.00", later),
    ], S.DELIVERY_FEED)
    results = []
    for label, batches in (("whole", [old.unionByName(new)]), ("in-order", [old, new]), ("reversed", [new, old])):
        wh = branch(loaded, label)
        for batch in batches:
            ST.ledger_batch(wh, batch)
        results.append([rows(wh.table(name, schema).drop("id")) for name, schema in (
            (stg.STG_DELIVERIES, S.ENVELOPE), (M.DM_DELIVERIES, S.DM_DELIVERIES), (MT.LEDGER, S.LEDGER))])
    ledger = {(r["courier_id"], r["settlement_month"]): r["orders_count"] for r in results[0][2]}
    assert ledger == {("c1", 5): 2, ("c2", 6): 2, ("c3", 6): 2}
    assert results[1] == results[0] and results[2] == results[0]


def test_correction_survives_a_stop_before_the_ledger_is_refreshed(spark, loaded):
    wh = branch(loaded, "ledger-stop")
    ST.ledger_batch(wh, golden_sources(spark, with_late_user=True).delivery_feed)
    moved = spark.createDataFrame([delivery("d3", "c3", "o4", DAY, "2022-06-01 10:40:00", 3, "1200.00", "50.00",
                                            dt.datetime(2022, 6, 5))], S.DELIVERY_FEED)
    wh.interrupt_before_cursor = {MT.WF_LEDGER}
    with pytest.raises(RunInterrupted):
        ST.ledger_batch(wh, moved)
    wh = Warehouse(spark, wh.root)
    ST.ledger_batch(wh, moved)
    assert rows(wh.table(MT.LEDGER, S.LEDGER).drop("id")) == rows(MT.ledger_from_model(wh))
    assert M.corrected_deliveries(wh).isEmpty()
