"""Incremental behaviour: replays, splits, retries, restarts and whole-record accounting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larder import config as C
from larder import schemas as S
from larder.plans import marts as MT
from larder.plans import model as M
from larder.plans import reports as R
from larder.plans import staging as stg
from larder.plans.bookkeeping import QUARANTINE, all_pending
from larder.plans.pipeline import fresh_warehouse, run_until_done, run_warehouse
from larder.sources.tables import Sources, read_source
from larder.store import Warehouse

from frames import rows


def test_replay_writes_nothing(spark, small):
    wh = R.loaded_warehouse(spark, small)
    version = wh.state_version()
    run_warehouse(wh, Sources.from_folder(spark, small))
    assert Warehouse(spark, wh.root).state_version() == version


@pytest.fixture(scope="module")
def two_runs(spark, small):
    return R._two_runs(spark, small, "test-two-runs")


def test_refreshed_marts_equal_full_recompute(two_runs):
    _, wh = two_runs
    stored = wh.table(MT.SETTLEMENT, S.SETTLEMENT).drop("id")
    assert rows(stored) == rows(MT.settlement_from_model(wh))
    ledger = wh.table(MT.LEDGER, S.LEDGER).drop("id", "courier_name")
    assert rows(ledger) == rows(MT.ledger_from_model(wh).drop("courier_name"))


def test_refresh_keeps_mart_ids_and_names(two_runs):
    first, wh = two_runs
    before = {(r["restaurant_id"], r["settlement_date"]): (r["id"], r["restaurant_name"])
              for r in rows(first.table(MT.SETTLEMENT, S.SETTLEMENT))}
    after = {(r["restaurant_id"], r["settlement_date"]): (r["id"], r["restaurant_name"])
             for r in rows(wh.table(MT.SETTLEMENT, S.SETTLEMENT))}
    assert all(after[k] == v for k, v in before.items())


def test_pending_orders_retry_and_keep_first_ids(spark, two_runs):
    first, wh = two_runs
    ids1 = {r["order_key"]: r["id"] for r in rows(M.table(first, M.DM_ORDERS))}
    ids2 = {r["order_key"]: r["id"] for r in rows(M.table(wh, M.DM_ORDERS))}
    assert all(ids2[k] == v for k, v in ids1.items())
    held = {r["record_id"] for r in rows(all_pending(first)) if r["target"] == M.DM_ORDERS}
    still = {r["record_id"] for r in rows(all_pending(wh)) if r["target"] == M.DM_ORDERS}
    assert held - still <= set(ids2)            # every order leaving pending was loaded
    assert not (still & set(ids2))


def test_every_record_is_loaded_pending_or_quarantined(spark, odd):
    wh = R.loaded_warehouse(spark, odd)
    quarantined = rows(wh.table(QUARANTINE, S.QUARANTINE))
    pending = rows(all_pending(wh))
    cases = [
        (M.DM_ORDERS, wh.table(stg.STG_ORDERS, S.ENVELOPE).select(F.col("object_id").alias("k")),
         M.table(wh, M.DM_ORDERS).select(F.col("order_key").alias("k"))),
        (M.DM_DELIVERIES, wh.table(stg.STG_DELIVERIES, S.ENVELOPE).select(F.col("object_id").alias("k")),
         M.table(wh, M.DM_DELIVERIES).select(F.col("delivery_key").alias("k"))),
    ]
    for target, staged, loaded in cases:
        keys = {r["k"] for r in staged.collect()}
        done = [r["k"] for r in loaded.collect()]
        assert len(done) == len(set(done))
        held = {r["record_id"] for r in pending if r["target"] == target}
        bad = {r["record_id"] for r in quarantined if r["target"] == target}
        assert not (set(done) & held) and not (set(done) & bad) and not (held & bad)
        assert set(done) | held | bad == keys
    events = read_source(spark, odd, "bonus_outbox").where(F.col("event_type") == C.SALES_EVENT_TYPE)
    event_ids = {str(r["id"]) for r in events.select("id").collect()}
    loaded = {str(r["event_id"]) for r in M.table(wh, M.FCT_PRODUCT_SALES).select("event_id").collect()}
    held = {r["record_id"] for r in pending if r["target"] == M.FCT_PRODUCT_SALES}
    bad = {r["record_id"] for r in quarantined if r["target"] == M.FCT_PRODUCT_SALES}
    assert not (loaded & held) and not (loaded & bad) and not (held & bad)
    assert loaded <= event_ids and held <= event_ids and bad <= event_ids


def test_restart_after_any_stop_adds_no_duplicates(spark, small):
    stops = {C.WF_ORDERS, C.WF_OUTBOX, C.WF_DELIVERIES, C.WF_DM_ORDERS, C.WF_FCT_SALES, C.WF_DM_DELIVERIES,
             MT.WF_SETTLEMENT, MT.WF_LEDGER}
    wh = run_until_done(spark, fresh_warehouse(spark, "restart").root, Sources.from_folder(spark, small), stops)
    plain = R.loaded_warehouse(spark, small)
    for name in M.TABLE_SCHEMAS:
        assert rows(M.table(wh, name)) == rows(M.table(plain, name)), name
    assert rows(wh.table(MT.LEDGER, S.LEDGER)) == rows(plain.table(MT.LEDGER, S.LEDGER))
    assert rows(wh.table(MT.SETTLEMENT, S.SETTLEMENT)) == rows(plain.table(MT.SETTLEMENT, S.SETTLEMENT))


def test_outbox_split_into_runs_equals_the_source(spark, small):
    staged = R.incremental_load(spark, small)
    assert rows(staged, "id") == rows(read_source(spark, small, "bonus_outbox"), "id")


def test_bounded_staging_drains_a_backlog_without_losing_ties(spark, small):
    src = Sources.from_folder(spark, small)
    wh = fresh_warehouse(spark, "bounded")
    for _ in range(20):
        if not stg.stage_documents(wh, src.order_docs, stg.STG_ORDERS, C.WF_ORDERS, limit=60):
            break
    whole = R.loaded_warehouse(spark, small).table(stg.STG_ORDERS, S.ENVELOPE)
    assert rows(wh.table(stg.STG_ORDERS, S.ENVELOPE).drop("id"), "object_id") == rows(whole.drop("id"), "object_id")


def test_cursor_state_after_staging(spark, small):
    got = {r["workflow_key"]: (r["cursor_name"], r["cursor_value"]) for r in rows(R.cursor_state(spark, small))}
    outbox = read_source(spark, small, "bonus_outbox").agg(F.max("id")).first()[0]
    assert got[C.WF_OUTBOX] == (C.CURSOR_ID, str(outbox))
    assert len(got) == 7 and all(v[0] in (C.CURSOR_ID, C.CURSOR_TS) for v in got.values())
    orders_max = read_source(spark, small, "order_docs").agg(F.max("update_ts")).first()[0]
    assert got[C.WF_ORDERS][1] == orders_max.strftime("%Y-%m-%d %H:%M:%S.%f")
