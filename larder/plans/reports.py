"""Runnable jobs and reports, each a function of (spark, source folder) -> DataFrame.

Reports "after one full run" share one load of the folder per Spark
application: a completed load is never written again, so reading it from
several reports is safe. Jobs that exercise several runs, restarts or streams
load into a fresh warehouse of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import config as C
from larder import schemas as S
from larder.functions.json_text import whole_json
from larder.functions.times import ntz, parse_ts_iso
from larder.operators.envelope import stage_envelope
from larder.operators.keys import append_surrogate_keys
from larder.operators.merge import merge_insert_if_absent, merge_upsert, reduce_earliest, reduce_latest
from larder.operators.payloads import elements, is_present, member, parse_payload, read_as
from larder.operators.quality import check_rule, duplicate_keys, orphans, violations
from larder.operators.watermark import high_water_marks
from larder.plans import analysis as AN
from larder.plans import corrections
from larder.plans import marts as MT
from larder.plans import model as M
from larder.plans import payouts
from larder.plans import staging as stg
from larder.plans.bookkeeping import QUARANTINE, all_pending, pending_of, waiting_records
from larder.plans.pipeline import (
    fresh_warehouse, run_model, run_until_done, run_warehouse, run_wave, staging_jobs, staging_wave,
)
from larder.session import new_work_folder
from larder.sources.cursors import bounded_batch, read_in_batches, scan_staged_delta, scan_ts_cursor, scan_typed_events
from larder.sources.tables import Sources, read_source
from larder.store import Warehouse

# The cut between the first and second run of the two-run jobs.
SECOND_RUN_FROM = dt.datetime(2023, 1, 1)

_loaded: dict[tuple[str, str], str] = {}


def loaded_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse after one full run from empty state over `source_dir` (shared per application)."""
    key = (spark.sparkContext.applicationId, source_dir)
    if key not in _loaded:
        wh = fresh_warehouse(spark, "load")
        run_warehouse(wh, Sources.from_folder(spark, source_dir))
        _loaded[key] = wh.root
    return Warehouse(spark, _loaded[key])


# ---------------------------------------------------------------- marts
def restaurant_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily settlement per restaurant (units sold, sales, bonuses, fee, reward), as stored."""
    return loaded_warehouse(spark, source_dir).table(MT.SETTLEMENT, S.SETTLEMENT).drop("id")


def settlement_order_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily settlement counting distinct orders instead of units."""
    return MT.settlement_from_model(loaded_warehouse(spark, source_dir), count="orders")


def settlement_natural_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily settlement keyed by the restaurant's source id."""
    return MT.settlement_from_model(loaded_warehouse(spark, source_dir), key="natural")


def courier_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly courier payout by the written rules, as stored in the ledger mart."""
    return loaded_warehouse(spark, source_dir).table(MT.LEDGER, S.LEDGER).drop("id")


def courier_ledger_gross_commission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly courier ledger with 5% taken from payouts and tips, truncated."""
    return MT.ledger_from_model(loaded_warehouse(spark, source_dir), commission_on="total")


def mart_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart groups held out because a measure came out negative (the marts' check), with why.

    A settlement day whose bonuses exceed 75% of its sales would pay the
    restaurant a negative reward; it is kept out of the mart and listed here
    for finance to review instead of failing the whole refresh.
    """
    return MT.mart_rejects(loaded_warehouse(spark, source_dir))


def courier_payout_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments to couriers on each pay day, from what was known then; later corrections follow in later payments."""
    wh = loaded_warehouse(spark, source_dir).branch(new_work_folder(spark, "payouts"))
    return payouts.pay_couriers(wh, read_source(spark, source_dir, "delivery_feed"))


def _deliveries_by_month(wh: Warehouse) -> DataFrame:
    return MT.deliveries_by_month(M.side(wh, M.DM_DELIVERIES), M.side(wh, M.DM_ORDERS),
                                  M.side(wh, M.DM_TIMESTAMPS))


def delivery_payouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery: its courier-month's tier share and minimum, and its payout."""
    wh = loaded_warehouse(spark, source_dir)
    return MT.delivery_payouts(_deliveries_by_month(wh), M.side(wh, M.DM_COURIERS))


def courier_month_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per courier and order month: rating count, sum, rounded mean and exact tier."""
    wh = loaded_warehouse(spark, source_dir)
    return MT.month_tiers(_deliveries_by_month(wh), M.side(wh, M.DM_COURIERS))


# ---------------------------------------------------------------- analyst views
def join_sales_snowflake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales fact with its order, order date, the order's restaurant and the product."""
    wh = loaded_warehouse(spark, source_dir)
    return AN.sales_lines(M.side(wh, M.FCT_PRODUCT_SALES), M.side(wh, M.DM_ORDERS), M.side(wh, M.DM_TIMESTAMPS),
                          M.side(wh, M.DM_RESTAURANTS), M.side(wh, M.DM_PRODUCTS))


def join_deliveries_snowflake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivery with its courier, its order and the order's year and month."""
    wh = loaded_warehouse(spark, source_dir)
    return AN.delivery_lines(M.side(wh, M.DM_DELIVERIES), M.side(wh, M.DM_ORDERS), M.side(wh, M.DM_TIMESTAMPS),
                             M.side(wh, M.DM_COURIERS))


def agg_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed orders' sales per restaurant and day: orders, units and unrounded money sums."""
    wh = loaded_warehouse(spark, source_dir)
    return AN.daily_sales(M.side(wh, M.FCT_PRODUCT_SALES), M.side(wh, M.DM_ORDERS), M.side(wh, M.DM_TIMESTAMPS),
                          M.side(wh, M.DM_RESTAURANTS))


def lookup_last_wins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product id: its number of listings and the listing its sales resolve to."""
    wh = loaded_warehouse(spark, source_dir)
    return AN.product_resolution(M.side(wh, M.DM_PRODUCTS), M.side(wh, M.DM_RESTAURANTS))


def filter_closed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose status is exactly CLOSED, with natural restaurant and user ids and order time."""
    wh = loaded_warehouse(spark, source_dir)
    return AN.closed_orders(M.side(wh, M.DM_ORDERS), M.side(wh, M.DM_TIMESTAMPS), M.side(wh, M.DM_RESTAURANTS),
                            M.side(wh, M.DM_USERS))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Of the users who first ordered in a month, how many ordered again in each later month, and for how much."""
    wh = loaded_warehouse(spark, source_dir)
    return AN.customer_retention(M.side(wh, M.FCT_PRODUCT_SALES), M.side(wh, M.DM_ORDERS), M.side(wh, M.DM_TIMESTAMPS))


# ---------------------------------------------------------------- model tables
def _model_table(name: str, drop: tuple[str, ...] = ()):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return M.table(loaded_warehouse(spark, source_dir), name).drop(*drop)

    job.__name__ = name
    job.__doc__ = f"The {name} table after one full run from empty state."
    return job


dds_users = _model_table(M.DM_USERS)
dds_restaurants = _model_table(M.DM_RESTAURANTS)
dds_products = _model_table(M.DM_PRODUCTS)
dds_timestamps = _model_table(M.DM_TIMESTAMPS)
dds_couriers = _model_table(M.DM_COURIERS)
dds_orders = _model_table(M.DM_ORDERS)
dds_product_sales = _model_table(M.FCT_PRODUCT_SALES, ("event_id", "position"))
dds_deliveries = _model_table(M.DM_DELIVERIES)


def staging_to_snowflake(spark: SparkSession, source_dir: str) -> DataFrame:
    """The model job over a full staging run: returns the sales facts it built."""
    return dds_product_sales(spark, source_dir)


def quarantine_bad_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged record a job rejected, with the table it was meant for and why."""
    return loaded_warehouse(spark, source_dir).table(QUARANTINE, S.QUARANTINE)


def pending_parents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records held back after one full run, one row per missing parent."""
    return all_pending(loaded_warehouse(spark, source_dir))


# ---------------------------------------------------------------- staging tables
def _staging_table(name: str, schema):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        loaded = _loaded.get((spark.sparkContext.applicationId, source_dir))
        if loaded:
            return Warehouse(spark, loaded).table(name, schema)
        # One table needs its own staging job, not the model and marts of a whole load.
        wh = fresh_warehouse(spark, "staging")
        staging_jobs(wh, Sources.from_folder(spark, source_dir))[name]()
        return wh.table(name, schema)

    job.__name__ = name
    job.__doc__ = f"The {name} staging table after one staging run from empty state."
    return job


stg_order_restaurants = _staging_table(stg.STG_RESTAURANTS, S.ENVELOPE)
stg_order_users = _staging_table(stg.STG_USERS, S.ENVELOPE)
stg_order_orders = _staging_table(stg.STG_ORDERS, S.ENVELOPE)
stg_bonus_ranks = _staging_table(stg.STG_RANKS, S.RANKS)
stg_bonus_users = _staging_table(stg.STG_BONUS_USERS, S.BONUS_USERS)
stg_bonus_events = _staging_table(stg.STG_EVENTS, S.OUTBOX)
stg_api_couriers = _staging_table(stg.STG_COURIERS, S.ENVELOPE)
stg_api_restaurants = _staging_table(stg.STG_FEED_RESTAURANTS, S.ENVELOPE)
stg_api_deliveries = _staging_table(stg.STG_DELIVERIES, S.ENVELOPE)


def bonus_system_to_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bonus-system staging job (ranks, users, outbox); returns the staged outbox."""
    wh = fresh_warehouse(spark, "bonus")
    stg.run_bonus_system(wh, Sources.from_folder(spark, source_dir))
    return wh.table(stg.STG_EVENTS, S.OUTBOX)


def order_system_to_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-system staging job (three collections); returns the staged orders."""
    wh = fresh_warehouse(spark, "orders")
    stg.run_order_system(wh, Sources.from_folder(spark, source_dir))
    return wh.table(stg.STG_ORDERS, S.ENVELOPE)


def courier_api_to_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """The courier-service staging job (two snapshots, delivery feed); returns staged deliveries."""
    wh = fresh_warehouse(spark, "api")
    stg.run_courier_api(wh, Sources.from_folder(spark, source_dir))
    return wh.table(stg.STG_DELIVERIES, S.ENVELOPE)


STAGING_WORKFLOWS = (C.WF_RANKS, C.WF_BONUS_USERS, C.WF_OUTBOX, C.WF_RESTAURANTS, C.WF_USERS, C.WF_ORDERS,
                     C.WF_DELIVERIES)


def cursor_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each staging workflow's saved cursor after one staging run from empty state."""
    wh = loaded_warehouse(spark, source_dir)
    rows = [r for r in wh.cursors() if r[0] in STAGING_WORKFLOWS]
    return spark.createDataFrame(rows, S.CURSORS)


def incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the outbox in three runs split at two ids, then a fourth run with nothing new."""
    outbox = read_source(spark, source_dir, "bonus_outbox")
    cuts = outbox.agg(F.percentile_approx("id", [0.3, 0.7]).alias("q")).first()["q"] or []
    wh = fresh_warehouse(spark, "outbox")
    for cut in list(cuts) + [None, None]:
        stg.stage_outbox(wh, outbox if cut is None else outbox.where(F.col("id") <= F.lit(cut)))
    return wh.table(stg.STG_EVENTS, S.OUTBOX)


def scan_staged_delta_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged outbox rows above the median staged id (the lower middle one)."""
    staged = loaded_warehouse(spark, source_dir).table(stg.STG_EVENTS, S.OUTBOX)
    return scan_staged_delta(staged, kth_smallest(staged, "id", lower_median_rank(staged)))


def lower_median_rank(df: DataFrame) -> int:
    n = df.count()
    return max((n + 1) // 2, 1)


def kth_smallest(df: DataFrame, col: str, k: int):
    """Exact k-th smallest value of a unique column, by a distributed rank (no single-task sort)."""
    ranked = append_surrogate_keys(df.select(col), [col], 0, "_rank")
    row = ranked.where(F.col("_rank") == k).select(col).first()
    return row[0] if row else -1


# ---------------------------------------------------------------- multi-run jobs
def _two_runs(spark: SparkSession, source_dir: str, label: str):
    src = Sources.from_folder(spark, source_dir)
    wh = fresh_warehouse(spark, label)
    run_warehouse(wh, src.seen_before(SECOND_RUN_FROM))
    first = Warehouse(spark, wh.root)
    run_warehouse(wh, src)
    return first, wh


def retry_late_parents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders pending after a first run that load in the second, with what held them back."""
    first, wh = _two_runs(spark, source_dir, "retry")
    order = F.array_position(F.array(*[F.lit(x) for x in ("restaurant", "timestamp", "user")]), F.col("missing"))
    held = pending_of(first, M.DM_ORDERS)
    first_missing = held.groupBy("record_id").agg(F.min_by("missing", order).alias("missing"))
    loaded_before = M.table(first, M.DM_ORDERS).select("order_key")
    now = M.table(wh, M.DM_ORDERS).join(loaded_before, "order_key", "left_anti")
    return first_missing.join(now, first_missing["record_id"] == now["order_key"]).select(
        "order_key", "missing", "order_status")


def replay_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records repaired after a full run because only a fraction of a second kept them out, and what then loads with them."""
    wh = loaded_warehouse(spark, source_dir).branch(new_work_folder(spark, "replay"))
    return corrections.replay_quarantine(wh)


# When the runs take place over which `pending_age` follows waiting records.
FOLLOWED_RUNS = (dt.datetime(2022, 7, 1), dt.datetime(2023, 1, 1), dt.datetime(2023, 7, 1), dt.datetime(2024, 1, 1))


def pending_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records still held back after four runs, with the runs and days that each has waited for its parent.

    A long wait points to a parent that will never arrive. The last run sees everything.
    """
    src = Sources.from_folder(spark, source_dir)
    wh = fresh_warehouse(spark, "ages")
    for run_time in FOLLOWED_RUNS:
        seen = src if run_time == FOLLOWED_RUNS[-1] else src.seen_before(run_time)
        wh.run_time = run_time
        run_wave(staging_wave(wh, seen))
        run_model(wh)
    return waiting_records(wh).select(
        "target", "record_id", "missing", "runs", "waiting_since",
        F.date_diff(ntz(FOLLOWED_RUNS[-1]), "waiting_since").alias("waited_days"))


def settle_status_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurant days whose settlement changes once the orders' later versions are known.

    The first load knows only the earliest version of each order.
    """
    return corrections.settle_in_two_loads(fresh_warehouse(spark, "status"), Sources.from_folder(spark, source_dir))


def refresh_settlement_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """The settlement mart after a full first run and an incremental second run."""
    _, wh = _two_runs(spark, source_dir, "settle2")
    return wh.table(MT.SETTLEMENT, S.SETTLEMENT).drop("id")


def refresh_ledger_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """The courier ledger after a full first run and an incremental second run."""
    _, wh = _two_runs(spark, source_dir, "ledger2")
    return wh.table(MT.LEDGER, S.LEDGER).drop("id")


def warehouse_end_to_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """All sources from empty state through staging and model into both marts; returns the ledger.

    The completed load is exactly the one the reports read, so it becomes the
    application's shared load of `source_dir` when there is none yet.
    """
    wh = fresh_warehouse(spark, "e2e")
    run_warehouse(wh, Sources.from_folder(spark, source_dir))
    _loaded.setdefault((spark.sparkContext.applicationId, source_dir), wh.root)
    return wh.table(MT.LEDGER, S.LEDGER).drop("id")


# Workflows at which the restart job stops between data and cursor, one after another.
RESTART_STOPS = {C.WF_ORDERS, C.WF_OUTBOX, C.WF_DM_ORDERS, C.WF_FCT_SALES, C.WF_DM_DELIVERIES, MT.WF_SETTLEMENT}


def warehouse_restart_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load stopped after data writes but before cursor saves, restarted each time; sales facts."""
    root = new_work_folder(spark, "restart")
    wh = run_until_done(spark, root, Sources.from_folder(spark, source_dir), RESTART_STOPS)
    return M.table(wh, M.FCT_PRODUCT_SALES).drop("event_id", "position")


# ---------------------------------------------------------------- source-level operators
def scan_ts_cursor_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """User document versions changed after 2022-03-01 00:00:00 (exclusive), no limit."""
    return scan_ts_cursor(read_source(spark, source_dir, "user_docs"), dt.datetime(2022, 3, 1))


def scan_id_cursor_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The third call of a 1,000-row id-cursor read over the outbox (ids ranked 2,001-3,000)."""
    return read_in_batches(read_source(spark, source_dir, "bonus_outbox"), "id", C.DEFAULT_BATCH_LIMIT, calls=3)


def scan_typed_events_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """bonus_transaction outbox rows with id above the smallest id plus 100."""
    outbox = read_source(spark, source_dir, "bonus_outbox")
    low = outbox.agg(F.min("id")).first()[0]
    return scan_typed_events(outbox, C.SALES_EVENT_TYPE, (low if low is not None else 0) + 100)


def bounded_batch_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The next batch of 1,000 order versions after the first cursor, ties at the edge kept."""
    docs = read_source(spark, source_dir, "order_docs")
    return bounded_batch(docs, "update_ts", C.FIRST_DOCUMENT_CURSOR, C.DEFAULT_BATCH_LIMIT)


COLLECTIONS = ("restaurant_docs", "user_docs", "order_docs")


def agg_high_water_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next cursor and rows read per collection, from a previous cursor of 2022-06-30 12:00:00."""
    previous = dt.datetime(2022, 6, 30, 12, 0, 0)
    docs = None
    for name in COLLECTIONS:
        part = read_source(spark, source_dir, name).select(F.lit(name).alias("collection"), "update_ts")
        docs = part if docs is None else docs.unionByName(part)
    marks = high_water_marks(docs, "collection", "update_ts", ntz(previous))
    names = spark.createDataFrame([(n,) for n in COLLECTIONS], "collection string")
    return names.join(marks, "collection", "left").select(
        "collection", F.coalesce("next_cursor", ntz(previous)).alias("next_cursor"),
        F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"))


def stage_envelope_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order document as an envelope (id text, canonical JSON, update_ts); repeats kept."""
    return stage_envelope(read_source(spark, source_dir, "order_docs"), "object_id", "doc", "update_ts")


def _sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """(event_id, position, item) of every product_payments element of the bonus transactions that are valid JSON."""
    outbox = read_source(spark, source_dir, "bonus_outbox").where(F.col("event_type") == C.SALES_EVENT_TYPE)
    lines = outbox.select("id", elements(member(whole_json(F.col("event_value")), "product_payments")).alias("lines"))
    return lines.select(F.col("id").alias("event_id"), F.posexplode("lines").alias("position", "item"))


def _line_field(name: str, kind) -> Column:
    return read_as(member(F.col("item"), name), kind)


def json_explode(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per product_payments line of each bonus transaction; what a line lacks is null."""
    return _sales_lines(spark, source_dir).select(
        "event_id", "position", _line_field("product_id", S.T.StringType()).alias("product_id"),
        _line_field("quantity", S.T.LongType()).cast("int").alias("quantity"),
        _line_field("product_cost", S.WIDE).cast(S.MONEY).alias("product_cost"))


def sales_line_rules() -> list:
    rules = [(f"not_null:{f}", is_present(member(F.col("item"), f))) for f in S.PRODUCT_PAYMENT_FIELDS]
    rules += [check_rule(_line_field(f, S.WIDE) >= 0, f"check:{f} >= 0") for f in M.NON_NEGATIVE_LINE_FIELDS]
    return rules


def check_row_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines breaking a not-null or non-negative rule, with the sorted rule names."""
    marked = _sales_lines(spark, source_dir).select("event_id", "position", violations(sales_line_rules()).alias("violations"))
    return marked.where(F.size("violations") > 0)


def check_key_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery-feed keys duplicated within a fetch, and orders or couriers that do not exist."""
    feed = read_source(spark, source_dir, "delivery_feed")
    pk = duplicate_keys(feed, ["fetched_at", "delivery_id"]).select(F.lit("pk").alias("constraint"), "delivery_id")
    fk_order = orphans(feed, read_source(spark, source_dir, "order_docs"), "order_id", "object_id").select(
        F.lit("fk_order").alias("constraint"), "delivery_id")
    fk_courier = orphans(feed, read_source(spark, source_dir, "courier_feed"), "courier_id", "_id").select(
        F.lit("fk_courier").alias("constraint"), "delivery_id")
    return pk.unionByName(fk_order).unionByName(fk_courier).distinct()


def late_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries first fetched after a later-timed delivery had been fetched: a delivery_ts cursor misses them.

    The running maximum is taken over fetches (one row per fetch time), a table
    that grows with the number of fetches, not with the deliveries.
    """
    from pyspark.sql import Window

    feed = read_source(spark, source_dir, "delivery_feed").withColumn("t", parse_ts_iso("delivery_ts"))
    first = feed.groupBy("delivery_id").agg(
        F.min("fetched_at").alias("first_fetched_at"), F.min_by("t", "fetched_at").alias("delivery_ts"))
    per_fetch = feed.groupBy("fetched_at").agg(F.max("t").alias("_hi"))
    before = Window.orderBy("fetched_at").rowsBetween(Window.unboundedPreceding, -1)
    cursor = per_fetch.select(F.col("fetched_at").alias("first_fetched_at"),
                              F.max("_hi").over(before).alias("cursor_then"))
    return first.join(cursor, "first_fetched_at").where(F.col("delivery_ts") < F.col("cursor_then")).select(
        "delivery_id", "delivery_ts", "first_fetched_at", "cursor_then")


def order_delivery_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed orders never delivered, deliveries of unclosed orders and of unknown orders."""
    docs = read_source(spark, source_dir, "order_docs")
    latest = reduce_latest(docs, "object_id", "update_ts")
    status = parse_payload(latest, "doc", S.struct(("final_status", S.T.StringType())))
    orders = status.select(F.col("object_id").alias("order_id"), F.col("p.final_status").alias("status"))
    feed = read_source(spark, source_dir, "delivery_feed").select("delivery_id", "order_id").distinct()
    closed = orders.where(F.col("status") == F.lit(C.CLOSED_STATUS))
    undelivered = closed.join(feed, "order_id", "left_anti").select(
        F.lit("closed_without_delivery").alias("issue"), F.col("order_id").alias("record_id"))
    joined = feed.join(orders.withColumn("_known", F.lit(True)), "order_id", "left")
    is_closed = F.coalesce(F.col("status") == F.lit(C.CLOSED_STATUS), F.lit(False))
    unclosed = joined.where(F.col("_known").isNotNull() & ~is_closed)
    unknown = joined.where(F.col("_known").isNull())
    return undelivered.unionByName(
        unclosed.select(F.lit("delivery_of_unclosed").alias("issue"), F.col("delivery_id").alias("record_id"))
    ).unionByName(
        unknown.select(F.lit("delivery_without_order").alias("issue"), F.col("delivery_id").alias("record_id"))
    ).distinct()


def merge_upsert_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries fetched from 2023 on upserted into those fetched before, by delivery_id."""
    feed = read_source(spark, source_dir, "delivery_feed")
    cut = ntz(SECOND_RUN_FROM)
    target = reduce_latest(feed.where(F.col("fetched_at") < cut), "delivery_id", "fetched_at")
    batch = reduce_latest(feed.where(F.col("fetched_at") >= cut), "delivery_id", "fetched_at")
    return merge_upsert(target.select(*feed.columns), batch.select(*feed.columns), "delivery_id").select(*feed.columns)


def merge_insert_if_absent_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """User document versions inserted month by month, only unseen ids: the first version wins."""
    docs = read_source(spark, source_dir, "user_docs").withColumn("_month", F.date_trunc("month", "update_ts"))
    months = [r[0] for r in docs.select("_month").distinct().orderBy("_month").collect()]
    wh = fresh_warehouse(spark, "firstwins")
    for month in months:
        batch = reduce_earliest(docs.where(F.col("_month") == F.lit(month)).drop("_month"), "object_id", "update_ts")
        wh.append("users", merge_insert_if_absent(wh.table("users", S.DOCUMENTS), batch.select(*S.DOCUMENTS.names),
                                                  "object_id"))
    return wh.table("users", S.DOCUMENTS)


def append_surrogate_keys_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """User ids numbered in two loads: ids of the first load never change, the second continues."""
    docs = read_source(spark, source_dir, "user_docs")
    first = docs.groupBy("object_id").agg(F.min("update_ts").alias("first_ts"))
    cut = ntz(dt.datetime(2022, 7, 1))
    load1 = append_surrogate_keys(first.where(F.col("first_ts") < cut).select("object_id"), ["object_id"], 0)
    load1 = load1.withColumn("load", F.lit(1))
    start = load1.agg(F.max("id")).first()[0] or 0
    rest = first.join(load1.select("object_id"), "object_id", "left_anti").select("object_id")
    load2 = append_surrogate_keys(rest, ["object_id"], int(start)).withColumn("load", F.lit(2))
    return load1.unionByName(load2).select(F.col("object_id").alias("user_id"), "id", F.col("load").cast("int"))
