"""Staged envelopes against a brute-force rendering of the landed documents in plain Python."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from larder.plans import reports as R

FIRST_CURSOR = dt.datetime(2022, 1, 1)


def unwrap(value):
    """Extended JSON to plain values: {"$oid": h} -> h, {"$date": t} -> 'yyyy-MM-dd HH:mm:ss'."""
    if isinstance(value, dict):
        if set(value) == {"$oid"}:
            return value["$oid"]
        if set(value) == {"$date"}:
            return value["$date"][:19].replace("T", " ")
        return {k: unwrap(v) for k, v in value.items()}
    if isinstance(value, list):
        return [unwrap(v) for v in value]
    return value


def latest_versions(path: str) -> dict[str, tuple]:
    best: dict[str, tuple] = {}
    for row in pq.read_table(path).to_pylist():
        if row["update_ts"] <= FIRST_CURSOR:
            continue
        kept = best.get(row["object_id"])
        if kept is None or row["update_ts"] > kept[0]:
            best[row["object_id"]] = (row["update_ts"], row["doc"])
    return best


@pytest.mark.parametrize("job,table", [("stg_order_orders", "order_docs"), ("stg_order_users", "user_docs"),
                                       ("stg_order_restaurants", "restaurant_docs")])
def test_document_envelopes(spark, odd, job, table):
    expected = latest_versions(f"{odd}/{table}.parquet")
    got = {r["object_id"]: r for r in getattr(R, job)(spark, odd).collect()}
    assert set(got) == set(expected)
    ids = [r["id"] for r in got.values()]
    assert len(set(ids)) == len(ids) and min(ids) > 0
    for key, (ts, doc) in expected.items():
        assert got[key]["update_ts"] == ts
        assert json.loads(got[key]["object_value"]) == unwrap(json.loads(doc))
        text = got[key]["object_value"]
        assert list(json.loads(text)) == sorted(json.loads(text))


def test_envelopes_keep_repeats(spark, small):
    rows = pq.read_table(f"{small}/order_docs.parquet").to_pylist()
    got = R.stage_envelope_report(spark, small).collect()
    assert len(got) == len(rows)
    by_key = {}
    for r in got:
        by_key.setdefault((r["object_id"], r["update_ts"]), []).append(json.loads(r["object_value"]))
    for row in rows:
        assert unwrap(json.loads(row["doc"])) in by_key[(row["object_id"], row["update_ts"])]


def test_feed_envelopes_first_fetch_wins(spark, odd):
    rows = sorted(pq.read_table(f"{odd}/courier_feed.parquet").to_pylist(), key=lambda r: r["fetched_at"])
    first: dict[str, dict] = {}
    for row in rows:
        first.setdefault(row["_id"], row)
    got = {r["object_id"]: r for r in R.stg_api_couriers(spark, odd).collect()}
    assert set(got) == set(first)
    for key, row in first.items():
        assert got[key]["update_ts"] == row["fetched_at"]
        value = json.loads(got[key]["object_value"])
        assert value["_id"] == key and set(value) == {"_id", "name"}


def test_delivery_envelopes_latest_fetch_wins(spark, small):
    rows = sorted(pq.read_table(f"{small}/delivery_feed.parquet").to_pylist(), key=lambda r: r["fetched_at"])
    last: dict[str, dict] = {}
    for row in rows:
        last[row["delivery_id"]] = row
    got = {r["object_id"]: r for r in R.stg_api_deliveries(spark, small).collect()}
    assert set(got) == set(last)
    for key, row in last.items():
        value = json.loads(got[key]["object_value"])
        assert value["rate"] == row["rate"] and value["order_id"] == row["order_id"]
        assert (value["sum"] is None) == (row["sum"] is None)
        if row["sum"] is not None:
            assert abs(value["sum"] - float(row["sum"])) < 1e-9
        assert got[key]["update_ts"] == dt.datetime.fromisoformat(row["delivery_ts"])


def test_table_in_parts_rewrites_only_touched_parts(spark):
    from larder.plans.pipeline import fresh_warehouse
    from larder.store import Warehouse

    wh = fresh_warehouse(spark, "parts")
    first = spark.createDataFrame([(1, "a", 0), (2, "b", 1), (3, "c", 2)], "id long, k string, b int")
    wh.replace_parts("t", first, "b", [0, 1, 2], id_col="id")
    untouched = wh.folders("t", [0, 2])
    second = spark.createDataFrame([(2, "b2", 1), (4, "d", 3)], "id long, k string, b int")
    wh.replace_parts("t", second, "b", [1, 3], id_col="id")
    wh.append_parts("t", spark.createDataFrame([(5, "b3", 1)], "id long, k string, b int"), "b", id_col="id")
    reopened = Warehouse(spark, wh.root)
    got = sorted(tuple(r) for r in reopened.table("t", "id long, k string").collect())
    assert got == [(1, "a"), (2, "b2"), (3, "c"), (4, "d"), (5, "b3")]
    assert reopened.folders("t", [0, 2]) == untouched
    assert sorted(r.k for r in reopened.table("t", "id long, k string", [1, 3]).collect()) == ["b2", "b3", "d"]
    assert reopened.high_id("t") == 5
    reopened.replace_parts("t", second.limit(0), "b", [3])
    assert reopened.table("t", "id long, k string", [3]).isEmpty() and reopened.table("t", "id long, k string").count() == 4
    reopened.replace("plain", first.drop("b"))
    with pytest.raises(ValueError):
        reopened.replace_parts("plain", first, "b", [0], id_col="id")


def test_opening_a_warehouse_reads_one_state_file(spark):
    import os

    from larder.plans.pipeline import fresh_warehouse
    from larder.store import Warehouse

    wh = fresh_warehouse(spark, "many-commits")
    for i in range(30):
        wh.save_cursor("job", "last", str(i))
    assert len(os.listdir(f"{wh.root}/_state".removeprefix("file:"))) <= 4      # with their checksums
    reopened = Warehouse(spark, wh.root)
    assert (reopened.cursor("job"), reopened.state_version()) == ("29", 30)


def test_large_period_is_written_as_several_files(spark):
    import glob

    from larder.plans.pipeline import fresh_warehouse

    wh = fresh_warehouse(spark, "large-part")
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    try:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64KB")
        rows = spark.range(0, 40_000, 1, 8).selectExpr("id", "uuid() AS k", "0 AS b")
        wh.append_parts("t", rows, "b")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert len(glob.glob(wh.folders("t")[0].removeprefix("file:") + "/*.parquet")) > 1


def test_document_ids_give_their_creation_period(spark):
    from pyspark.sql import functions as F

    from larder.functions.times import object_id_period

    ids = spark.createDataFrame([("61d0aa8c0000210000000001",), ("61d0aa8c0000210000000002",), ("not-an-object-id",)],
                                "k string")
    periods = [r.p for r in ids.select(object_id_period("k", 30).alias("p")).collect()]
    # 0x61d0aa8c seconds is 2022-01-01 19:25 UTC, day 18993 since 1970.
    assert periods[0] == periods[1] == 18993 // 30 and -64 <= periods[2] <= -1
    assert ids.select(object_id_period(F.col("k"), 1).alias("p")).first().p == 18993


def test_one_staged_table_needs_no_whole_load(spark, small, monkeypatch):
    monkeypatch.setattr(R, "_loaded", {})
    monkeypatch.setattr(R, "run_warehouse", None)
    assert R.stg_order_users(spark, small).count() == len(latest_versions(f"{small}/user_docs.parquet"))
