"""Orders that change after they were loaded, and how long held-back records wait. All rows are made up for the test."""

from __future__ import annotations

import dataclasses
import datetime as dt
import json

import duckdb
from pyspark.sql import functions as F

from larder import schemas as S
from larder.plans import marts as MT
from larder.plans import model as M
from larder.plans import reports as R
from larder.plans.bookkeeping import QUARANTINE, pending_of, replace_pending, waiting_records
from larder.plans.payload_fields import fields_of, payload_fields
from larder.plans.payouts import pay_couriers
from larder.plans.pipeline import fresh_warehouse, run_warehouse
from larder.sources.tables import Sources, read_source

from frames import rows

DAY = dt.datetime(2022, 6, 1, 10)


def changed_order(version, **fields):
    key, ts, text = version
    doc = {k: v for k, v in {**json.loads(text), **fields}.items() if v is not None}
    return key, ts, json.dumps(doc)


def test_only_periods_of_changed_orders_are_read(spark, small):
    wh = R.loaded_warehouse(spark, small)
    some = M.table(wh, M.DM_ORDERS).select(F.col("order_key").alias("record_id")).limit(1)
    for of_period, whole in ((M._staged_orders(wh, some), wh.table("stg_ordersystem_orders", S.ENVELOPE)),
                             (M.orders_of(wh, some, "record_id"), M.table(wh, M.DM_ORDERS))):
        assert len({f.split("created_period=")[1].split("/")[0] for f in of_period.inputFiles()}) == 1
        assert len(of_period.inputFiles()) < len(whole.inputFiles())


def test_waiting_records_count_their_runs(spark):
    wh = fresh_warehouse(spark, "waiting")

    def held(*pairs):
        return spark.createDataFrame(list(pairs), "record_id string, missing string")

    runs = [dt.datetime(2022, 1, d) for d in (1, 5, 9)]
    for run, records in zip(runs, (held(("x", "user")), held(("x", "user"), ("x", "restaurant"), ("y", "user")), held(("x", "user"), ("z", "user")))):
        wh.run_time = run
        replace_pending(wh, M.DM_ORDERS, records)
        version = wh.state_version()
        replace_pending(wh, M.DM_ORDERS, records)       # the same run again
        assert wh.state_version() == version
    got = {(r.record_id, r.missing): (r.runs, r.waiting_since) for r in waiting_records(wh).collect()}
    assert got == {("x", "user"): (3, runs[0]), ("z", "user"): (1, runs[2])}
    wh.run_time = None
    replace_pending(wh, M.DM_ORDERS, held(("x", "user")))
    assert [tuple(r) for r in pending_of(wh, M.DM_ORDERS).collect()] == [("x", "user")]
    assert waiting_records(wh).first().runs == 3


def test_age_of_waiting_records(spark, small):
    found = R.pending_age(spark, small).collect()
    still = {tuple(r) for r in R.pending_parents(spark, small).collect()}
    assert found and {(r.target, r.record_id, r.missing) for r in found if r.target == M.DM_ORDERS} == {t for t in still if t[0] == M.DM_ORDERS}
    for r in found:
        assert r.runs == len(R.FOLLOWED_RUNS) - R.FOLLOWED_RUNS.index(r.waiting_since)
        assert r.waited_days == (R.FOLLOWED_RUNS[-1] - r.waiting_since).days


def test_fields_of_payloads(spark, odd):
    assert fields_of('{"a": [1, {"$oid": "x"}], "a.b": null, "c": true}') == {
        ("$", "object"), ("$.a", "array"), ("$.a[]", "number"), ("$.a[]", "object"), ("$.a[].$oid", "string"), ("$.a.b", "null"), ("$.c", "boolean")}
    assert fields_of("{cut off") == fields_of(None) == fields_of("NaN") == fields_of("1 2") == {("$", "invalid")}
    whole = payload_fields(spark, odd).where("path = '$'").groupBy("source").agg(F.sum("payloads").alias("n")).collect()
    assert {r.source: r.n for r in whole}["order_docs"] == read_source(spark, odd, "order_docs").count()


def test_payments_add_up_to_the_ledger(spark, small):
    wh = R.loaded_warehouse(spark, small).branch(fresh_warehouse(spark, "payouts").root + "/branch")
    feed = read_source(spark, small, "delivery_feed")
    # What an early pay day knew, loaded by itself.
    day = sorted(r.d for r in feed.select(F.trunc("fetched_at", "month").alias("d")).distinct().collect())[4]
    known = dataclasses.replace(Sources.from_folder(spark, small), delivery_feed=feed.where(F.col("fetched_at") < F.lit(day).cast("timestamp_ntz")))
    early = run_warehouse(fresh_warehouse(spark, "known-early"), known).table(MT.LEDGER, S.LEDGER)
    payments = pay_couriers(wh, feed)
    key = ["courier_id", "settlement_year", "settlement_month"]

    def paid(until):
        sums = payments.where(until).groupBy(*key).agg(F.sum("payment_sum").alias("s")).where("s != 0").collect()
        return {tuple(r[k] for k in key): r.s for r in sums}

    def owed(ledger):
        return {tuple(r[k] for k in key): r.courier_reward_sum for r in ledger.collect() if r.courier_reward_sum}

    assert paid(F.col("payout_date") <= F.lit(day)) == owed(early)
    assert paid(F.lit(True)) == owed(wh.table(MT.LEDGER, S.LEDGER))
    version = wh.state_version()
    assert pay_couriers(wh, feed).count() == payments.count() and wh.state_version() == version
