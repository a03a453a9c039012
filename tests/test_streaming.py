"""Streams: files landing over time, restarts from the checkpoint, equal to the batch loads."""

from __future__ import annotations

import os
import tempfile
import threading

import pyarrow.compute as pc
import pyarrow.parquet as pq

from larder import schemas as S
from larder.plans import marts as MT
from larder.plans import model as M
from larder.plans import reports as R
from larder.plans import staging as stg
from larder.plans.pipeline import fresh_warehouse
from larder.streaming import jobs as ST

from frames import rows


def land(folder: str, source: str, table: str, part: int, mask) -> None:
    """Copy the rows of a landed table selected by `mask` into one new file of a landing folder."""
    data = pq.read_table(f"{source}/{table}.parquet")
    pq.write_table(data.filter(mask(data)), os.path.join(folder, f"{table}-{part:03d}.parquet"))


def test_outbox_stream_restarts_without_loss_or_repeat(spark, small):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ids = pq.read_table(f"{small}/bonus_outbox.parquet").column("id")
    lo, hi = pc.min(ids).as_py(), pc.max(ids).as_py()
    cut1, cut2 = lo + (hi - lo) // 3, lo + 2 * (hi - lo) // 3
    land(landing, small, "bonus_outbox", 1, lambda t: pc.less_equal(t["id"], cut1))
    land(landing, small, "bonus_outbox", 2, lambda t: pc.and_(pc.greater(t["id"], cut1), pc.less_equal(t["id"], cut2)))
    wh = fresh_warehouse(spark, "stream-outbox")
    ST.run_to_end(ST.landed_stream(spark, landing, "bonus_outbox", 1), ST.stage_outbox_batch, wh, "outbox")
    land(landing, small, "bonus_outbox", 3, lambda t: pc.greater(t["id"], cut2))
    ST.run_to_end(ST.landed_stream(spark, landing, "bonus_outbox", 1), ST.stage_outbox_batch, wh, "outbox")
    version = wh.state_version()
    ST.run_to_end(ST.landed_stream(spark, landing, "bonus_outbox", 1), ST.stage_outbox_batch, wh, "outbox")
    assert wh.state_version() == version
    expected = R.loaded_warehouse(spark, small).table(stg.STG_EVENTS, S.OUTBOX)
    assert rows(wh.table(stg.STG_EVENTS, S.OUTBOX), "id") == rows(expected, "id")


def test_order_docs_stream_keeps_newest_version_whatever_the_arrival_order(spark, small):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ts = pq.read_table(f"{small}/order_docs.parquet").column("update_ts")
    middle = pc.min(ts).as_py() + (pc.max(ts).as_py() - pc.min(ts).as_py()) / 2
    land(landing, small, "order_docs", 1, lambda t: pc.greater(t["update_ts"], middle))
    wh = fresh_warehouse(spark, "stream-orders")
    ST.run_to_end(ST.landed_stream(spark, landing, "order_docs", 1), ST.stage_order_docs_batch, wh, "orders")
    land(landing, small, "order_docs", 2, lambda t: pc.less_equal(t["update_ts"], middle))
    ST.run_to_end(ST.landed_stream(spark, landing, "order_docs", 1), ST.stage_order_docs_batch, wh, "orders")
    expected = R.loaded_warehouse(spark, small).table(stg.STG_ORDERS, S.ENVELOPE).drop("id")
    assert rows(wh.table(stg.STG_ORDERS, S.ENVELOPE).drop("id"), "object_id") == rows(expected, "object_id")


def test_fact_and_settlement_streams_equal_the_batch_load(spark, small):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ids = pq.read_table(f"{small}/bonus_outbox.parquet").column("id")
    cut = pc.min(ids).as_py() + (pc.max(ids).as_py() - pc.min(ids).as_py()) // 2
    land(landing, small, "bonus_outbox", 1, lambda t: pc.less_equal(t["id"], cut))
    wh = ST.dimensions_loaded(spark, small, "outbox")
    ST.run_to_end(ST.landed_stream(spark, landing, "bonus_outbox", 1), ST.settlement_batch, wh, "settle")
    land(landing, small, "bonus_outbox", 2, lambda t: pc.greater(t["id"], cut))
    ST.run_to_end(ST.landed_stream(spark, landing, "bonus_outbox", 1), ST.settlement_batch, wh, "settle")
    batch = R.loaded_warehouse(spark, small)
    cols = ["event_id", "position", "product_id", "order_id", "count", "price", "total_sum", "bonus_payment",
            "bonus_grant"]
    assert rows(M.table(wh, M.FCT_PRODUCT_SALES).select(*cols)) == rows(M.table(batch, M.FCT_PRODUCT_SALES).select(*cols))
    assert rows(wh.table(MT.SETTLEMENT, S.SETTLEMENT).drop("id")) == rows(R.restaurant_settlement(spark, small))


def test_ledger_stream_equals_the_batch_ledger(spark, small):
    got = ST.stream_ledger(spark, small)
    assert rows(got) == rows(R.courier_ledger(spark, small))


def test_registered_streams_equal_batch_staging(spark, small):
    assert rows(ST.stream_stage_deliveries(spark, small).drop("id"), "object_id") == rows(
        R.stg_api_deliveries(spark, small).drop("id"), "object_id")
    facts = ST.stream_facts_from_outbox(spark, small)
    assert facts.count() == R.dds_product_sales(spark, small).count()
    assert facts.select("event_id", "position").distinct().count() == facts.count()


def test_small_landed_files_are_taken_together(spark, small):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part in range(4):
        land(landing, small, "bonus_outbox", part, lambda t: pc.equal(pc.bit_wise_and(t["id"], 3), part))
    sizes = []
    wh = ST.stream_into(fresh_warehouse(spark, "stream-together"), landing, "bonus_outbox",
                        lambda wh, batch: (sizes.append(batch.count()), ST.stage_outbox_batch(wh, batch)), "outbox")
    assert sizes == [pq.read_metadata(f"{small}/bonus_outbox.parquet").num_rows]
    assert wh.table(stg.STG_EVENTS, S.OUTBOX).count() == sizes[0]


def test_collections_are_staged_side_by_side_before_a_stream_starts(spark, small, monkeypatch):
    together = threading.Barrier(3, timeout=120)
    stage = stg.stage_documents

    def stage_with_the_others(*args, **kwargs):
        together.wait()     # breaks if the three collections come one after another
        return stage(*args, **kwargs)

    monkeypatch.setattr(stg, "stage_documents", stage_with_the_others)
    wh = ST.dimensions_loaded(spark, small, "outbox")
    assert not wh.has(stg.STG_EVENTS) and wh.has(stg.STG_DELIVERIES)
    assert M.table(wh, M.DM_ORDERS).count() > 0 and M.table(wh, M.DM_COURIERS).count() > 0
