"""Staging jobs: copy each source into raw staging tables, incrementally and idempotently.

Each job reads its cursor, takes the batch past it, merges the batch into its
staging table, and saves the new cursor after the data. A rerun with nothing
new writes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder import config as C
from larder import schemas as S
from larder.functions.json_text import json_object
from larder.functions.times import format_cursor_ts, ntz, object_id_period, parse_cursor_ts, parse_ts_iso, year_month
from larder.operators.envelope import stage_envelope
from larder.operators.keys import join_side, restrict_to_keys
from larder.operators.merge import merge_insert_if_absent, merge_upsert, reduce_earliest, reduce_latest
from larder.operators.payloads import parse_payload
from larder.operators.watermark import batch_extent, next_cursor
from larder.plans.bookkeeping import quarantine
from larder.session import saved_rows
from larder.sources.cursors import scan_id_cursor, scan_ts_cursor
from larder.sources.paged import read_paged_feed
from larder.sources.tables import Sources
from larder.store import Warehouse

STG_RESTAURANTS = "stg_ordersystem_restaurants"
STG_USERS = "stg_ordersystem_users"
STG_ORDERS = "stg_ordersystem_orders"
STG_RANKS = "stg_bonussystem_ranks"
STG_BONUS_USERS = "stg_bonussystem_users"
STG_EVENTS = "stg_bonussystem_events"
STG_COURIERS = "stg_api_couriers"
STG_FEED_RESTAURANTS = "stg_api_restaurants"
STG_DELIVERIES = "stg_api_deliveries"

# Layout of the document tables: folders by the creation period of the document id (not stored
# in the files). A run rewrites only the periods its batch touches.
PERIOD = "created_period"
PERIOD_DAYS = 30
# The outbox is laid out in folders of so many neighbouring event ids.
ID_BLOCK = "id_block"
IDS_IN_BLOCK = 1_000_000

# Deliveries, their facts and both marts are laid out by month, yyyymm.
MONTH = "month"

# Fields of a delivery envelope, as fetched.
DELIVERY_ENVELOPE_FIELDS = tuple(f.name for f in S.DELIVERY_ITEMS.fields)


def periods_of(rows: DataFrame, id_col: str) -> list[int]:
    """Creation periods of the document ids in `rows`: as many values as periods, not rows."""
    return [r[0] for r in rows.select(object_id_period(id_col, PERIOD_DAYS)).distinct().collect() if r[0] is not None]


def id_blocks_of(rows: DataFrame, id_col: str) -> list[int]:
    """Outbox folders that hold the event ids in `rows`."""
    return [r[0] for r in rows.select(id_block(id_col)).distinct().collect() if r[0] is not None]


def id_block(id_col: str) -> Column:
    return F.floor(F.col(id_col).cast("long") / IDS_IN_BLOCK).cast("long")


def _ts_cursor(wh: Warehouse, key: str, default: dt.datetime) -> tuple[dt.datetime, bool]:
    saved = wh.cursor(key)
    return (parse_cursor_ts(saved) if saved else default), saved is not None


def _id_cursor(wh: Warehouse, key: str) -> tuple[int, bool]:
    saved = wh.cursor(key)
    return (int(saved) if saved else C.FIRST_ID_CURSOR), saved is not None


def stage_documents(
    wh: Warehouse, docs: DataFrame, table: str, workflow_key: str,
    first_cursor: dt.datetime = C.FIRST_DOCUMENT_CURSOR, limit: int | None = None, cursor_filter: bool = True,
) -> int:
    """Stage document versions past the update_ts cursor; newest version per object_id wins.

    Returns the number of versions read. The envelope of an existing object
    keeps its staging id; the cursor keeps full precision. A stream passes
    `cursor_filter=False` (its checkpoint tracks what was read); versions at or
    before the first cursor are never staged either way.
    """
    cursor, known = _ts_cursor(wh, workflow_key, first_cursor)
    if cursor_filter:
        batch = scan_ts_cursor(docs, cursor, limit)
    else:
        batch = scan_ts_cursor(docs, first_cursor, None)
    hi, n = batch_extent(batch, "update_ts")
    if n:
        latest = reduce_latest(batch.select("object_id", "update_ts", "doc"), "object_id", "update_ts")
        envelopes = stage_envelope(latest, "object_id", "doc", "update_ts").withColumns({
            "staged_in": F.lit(wh.state_version() + 1).cast("long"),
            PERIOD: object_id_period("object_id", PERIOD_DAYS)}).persist(StorageLevel.MEMORY_AND_DISK)
        touched = periods_of(envelopes, "object_id")
        target = wh.table(table, S.STAGED_DOCUMENTS, touched).withColumn(
            PERIOD, object_id_period("object_id", PERIOD_DAYS))
        merged = merge_upsert(target, envelopes, "object_id", id_col="id", batch_rows=n, start=wh.high_id(table))
        wh.replace_parts(table, merged, PERIOD, touched, id_col="id")
        envelopes.unpersist()
    if n or not known:
        wh.save_cursor(workflow_key, C.CURSOR_TS, format_cursor_ts(next_cursor(cursor, hi)))
    return n


def stage_newer_orders(wh: Warehouse, docs: DataFrame) -> None:
    """Upsert order versions whatever their order of arrival: only those newer than the staged one count.

    Versions may come late, with an update_ts that the cursor has passed already.
    """
    staged = wh.table(STG_ORDERS, S.ENVELOPE, periods_of(docs, "object_id")).select(
        "object_id", F.col("update_ts").alias("_staged_ts"))
    newer = docs.join(join_side(staged, None), "object_id", "left").where(
        F.col("_staged_ts").isNull() | (F.col("update_ts") > F.col("_staged_ts"))).drop("_staged_ts")
    stage_documents(wh, newer, STG_ORDERS, C.WF_ORDERS, cursor_filter=False)


def stage_ranks(wh: Warehouse, ranks: DataFrame, limit: int | None = None) -> int:
    """Stage ranks past the id cursor, upserting on id; a negative bonus_percent is quarantined."""
    cursor, known = _id_cursor(wh, C.WF_RANKS)
    batch = scan_id_cursor(ranks, cursor, limit)
    hi, n = batch_extent(batch, "id")
    if n:
        negative = F.coalesce(F.col("bonus_percent") < 0, F.lit(False))
        quarantine(wh, batch.where(negative).select(
            F.lit("bonussystem_ranks").alias("target"), F.col("id").alias("record_id"),
            F.lit("check failed: bonus_percent >= 0").alias("reason")))
        good = batch.where(~negative).select(*S.RANKS.names)
        wh.replace(STG_RANKS, merge_upsert(wh.table(STG_RANKS, S.RANKS), good, "id", batch_rows=n))
    if n or not known:
        wh.save_cursor(C.WF_RANKS, C.CURSOR_ID, str(next_cursor(cursor, hi)))
    return n


def stage_insert_only(
    wh: Warehouse, rows: DataFrame, table: str, schema, workflow_key: str, limit: int | None = None,
    cursor_filter: bool = True,
) -> int:
    """Stage rows past the id cursor, inserting only ids not yet staged (first row wins).

    Ids at or below the cursor are known to be staged, so the anti-join only
    reads staged rows above it - a range Parquet statistics prune. A stream
    passes `cursor_filter=False`: rows may land out of id order, so the whole
    batch is checked against the whole table instead, and rows that landed twice
    in it count once.
    """
    cursor, known = _id_cursor(wh, workflow_key)
    batch = scan_id_cursor(rows, cursor, limit) if cursor_filter else rows
    hi, n = batch_extent(batch, "id")
    if n:
        recent, new = wh.table(table, schema), batch.select(*schema.names)
        if cursor_filter:
            recent = recent.where(F.col("id") > F.lit(cursor))
        else:
            new = new.dropDuplicates(["id"])
        fresh = merge_insert_if_absent(recent, new, "id", batch_rows=n)
        wh.append_parts(table, fresh.withColumn(ID_BLOCK, id_block("id")), ID_BLOCK)
    if n or not known:
        wh.save_cursor(workflow_key, C.CURSOR_ID, str(next_cursor(cursor, hi)))
    return n


def stage_bonus_users(wh: Warehouse, users: DataFrame, limit: int | None = None) -> int:
    return stage_insert_only(wh, users, STG_BONUS_USERS, S.BONUS_USERS, C.WF_BONUS_USERS, limit)


def stage_outbox(wh: Warehouse, outbox: DataFrame, limit: int | None = None, cursor_filter: bool = True) -> int:
    """Stage every outbox event (all types, payload text unchanged) past the id cursor."""
    return stage_insert_only(wh, outbox, STG_EVENTS, S.OUTBOX, C.WF_OUTBOX, limit, cursor_filter)


def feed_snapshot_envelopes(feed: DataFrame) -> DataFrame:
    """One envelope per item id, from the first fetch that returned it, stamped with its load time."""
    first = reduce_earliest(feed.select("_id", "name", "fetched_at"), "_id", "fetched_at")
    return first.select(
        F.col("_id").alias("object_id"),
        json_object("_id", "name").alias("object_value"),
        F.col("fetched_at").alias("update_ts"),
    )


def stage_feed_snapshots(wh: Warehouse, feed: DataFrame, table: str) -> None:
    """Stage whole-feed snapshots insert-if-absent: later renames are ignored. No cursor."""
    envelopes = feed_snapshot_envelopes(feed)
    fresh = merge_insert_if_absent(wh.table(table, S.ENVELOPE), envelopes, "object_id", id_col="id",
                                   start=wh.high_id(table))
    wh.append(table, fresh, skip_empty=True, id_col="id")


def delivery_envelopes(rows: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Envelope of each delivery row: canonical JSON of its fields, stamped with delivery_ts; `also` columns pass through."""
    return rows.select(
        F.col("delivery_id").alias("object_id"),
        json_object(*DELIVERY_ENVELOPE_FIELDS).alias("object_value"),
        parse_ts_iso("delivery_ts").alias("update_ts"),
        "fetched_at", *also,
    )


def delivery_months(wh: Warehouse, deliveries: DataFrame, rows: int | None, id_col: str = "delivery_id") -> list[int]:
    """Folders of staging that hold some deliveries already: only ids and times are read to find them."""
    staged = wh.table(STG_DELIVERIES, S.ENVELOPE).select("object_id", "update_ts")
    held = restrict_to_keys(staged, deliveries.select(F.col(id_col).alias("object_id")), ["object_id"], rows)
    if held is staged:      # too many ids to look up one by one
        held = staged.join(join_side(deliveries.select(F.col(id_col).alias("object_id")), rows), "object_id", "left_semi")
    return [r[0] for r in held.select(year_month("update_ts")).distinct().collect()]


def latest_deliveries(wh: Warehouse, feed: DataFrame, feed_rows: int, months: list[int]) -> DataFrame:
    """Envelopes of the feed's latest fetch per delivery, less those staged from a later fetch already.

    `months` are the folders that hold its deliveries. `staged_value` is the payload
    each one replaces, NULL for a delivery not yet staged.
    """
    latest = delivery_envelopes(reduce_latest(feed, "delivery_id", "fetched_at"))
    staged = restrict_to_keys(wh.table(STG_DELIVERIES, S.STAGED_DELIVERIES, months),
                              feed.select(F.col("delivery_id").alias("object_id")), ["object_id"], feed_rows)
    staged = staged.select("object_id", F.col("object_value").alias("staged_value"),
                           F.col("fetched_at").alias("staged_at"))
    return latest.join(join_side(staged, feed_rows), "object_id", "left").where(
        F.col("staged_at").isNull() | (F.col("fetched_at") >= F.col("staged_at"))).drop("staged_at")


def stage_deliveries(wh: Warehouse, feed: DataFrame, track_landing: bool = True) -> int:
    """Stage landed delivery fetches not yet staged, upserting on delivery_id.

    The latest fetch wins, in whatever order fetches are staged. Staging is laid out
    by the month of delivery, and only months that the batch touches are rewritten.

    The cursor is the greatest delivery_ts read, the `from` bound of the next
    feed request. Landed pages are tracked by their fetch time, so a late
    delivery (old delivery_ts, new fetch) is staged like any other. A stream
    passes `track_landing=False`: its checkpoint already tracks what was read.
    """
    landed = wh.offset(C.WF_DELIVERIES) if track_landing else None
    batch = feed if landed is None else feed.where(F.col("fetched_at") > ntz(parse_cursor_ts(landed)))
    row = batch.agg(
        F.max("fetched_at").alias("fetched"), F.max(parse_ts_iso("delivery_ts")).alias("hi"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    cursor, known = _ts_cursor(wh, C.WF_DELIVERIES, C.FIRST_DOCUMENT_CURSOR)
    n = int(row["n"])
    if n:
        held = delivery_months(wh, batch, n)
        latest = latest_deliveries(wh, batch, n, held).drop("staged_value").persist(StorageLevel.MEMORY_AND_DISK)
        touched = sorted({*held, *(r[0] for r in latest.select(year_month("update_ts")).distinct().collect())})
        merged = merge_upsert(wh.table(STG_DELIVERIES, S.STAGED_DELIVERIES, touched), latest, "object_id", id_col="id",
                              batch_rows=n, start=wh.high_id(STG_DELIVERIES))
        wh.replace_parts(STG_DELIVERIES, merged.withColumn(MONTH, year_month("update_ts")), MONTH, touched, id_col="id")
        latest.unpersist()
    if n or not known:
        wh.save_cursor(C.WF_DELIVERIES, C.CURSOR_TS, format_cursor_ts(next_cursor(cursor, row["hi"])))
    if n and track_landing:
        wh.save_offset(C.WF_DELIVERIES, format_cursor_ts(row["fetched"]))
    return n


def feed_bound(wh: Warehouse, as_of: dt.datetime, lookback_days: int = C.DELIVERY_LOOKBACK_DAYS) -> str:
    """The `from` bound of the next delivery-feed request, in whole seconds.

    The saved cursor, or midnight `lookback_days` before `as_of` on the first
    run. Repeats at the bound are absorbed by the upsert.
    """
    saved = wh.cursor(C.WF_DELIVERIES)
    if saved:
        start = parse_cursor_ts(saved)
    else:
        start = dt.datetime.combine(as_of.date(), dt.time()) - dt.timedelta(days=lookback_days)
    return start.strftime("%Y-%m-%d %H:%M:%S")


def stage_delivery_feed(wh: Warehouse, fetch, run_time: dt.datetime) -> int:
    """Read the paged delivery feed from its bound on, and stage what it served; returns the number of rows.

    `fetch` is a page fetcher (see `sources.paged`). The pages are read once, into a
    folder of their own, before anything is staged: if one fails, staging and cursor
    stay as they were. A run that is served nothing changes nothing.
    """
    feed = read_paged_feed(wh.spark, fetch, S.DELIVERY_ITEMS, "delivery_id", page_size=C.PAGE_SIZE,
                           params={"from": feed_bound(wh, run_time)}, name="larder_delivery_feed")
    fetched = saved_rows(feed, "fetched")
    if fetched.isEmpty():
        return 0
    return stage_deliveries(wh, fetched.withColumn("fetched_at", ntz(run_time)), track_landing=False)


def staged_delivery_fields(wh: Warehouse) -> DataFrame:
    """Staged deliveries with the fields of their payload as columns, delivery_ts parsed."""
    p = parse_payload(wh.table(STG_DELIVERIES, S.ENVELOPE), "object_value", S.DELIVERY_FIELDS_PAYLOAD)
    return p.select(
        F.col("object_id").alias("delivery_id"), "p.order_id", "p.courier_id", "p.order_ts",
        F.col("update_ts").alias("delivery_ts"), "p.address", F.col("p.rate").cast("int").alias("rate"),
        F.col("p.sum").cast(S.MONEY).alias("sum"), F.col("p.tip_sum").cast(S.MONEY).alias("tip_sum"))


def run_bonus_system(wh: Warehouse, src: Sources, limit: int | None = None) -> None:
    stage_ranks(wh, src.bonus_ranks, limit)
    stage_bonus_users(wh, src.bonus_users, limit)
    stage_outbox(wh, src.bonus_outbox, limit)


def run_order_system(wh: Warehouse, src: Sources, limit: int | None = None) -> None:
    stage_documents(wh, src.restaurant_docs, STG_RESTAURANTS, C.WF_RESTAURANTS, limit=limit)
    stage_documents(wh, src.user_docs, STG_USERS, C.WF_USERS, limit=limit)
    stage_documents(wh, src.order_docs, STG_ORDERS, C.WF_ORDERS, limit=limit)


def run_courier_api(wh: Warehouse, src: Sources) -> None:
    stage_feed_snapshots(wh, src.courier_feed, STG_COURIERS)
    stage_feed_snapshots(wh, src.restaurant_feed, STG_FEED_RESTAURANTS)
    stage_deliveries(wh, src.delivery_feed)
