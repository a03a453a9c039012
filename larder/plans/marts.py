"""Marts: daily restaurant settlement and monthly courier ledger, in exact decimals.

Both aggregate first and join dimension names afterwards, so a restaurant or
courier holding a large share of the facts is combined map-side (partial
aggregation) before any shuffle, and the dimension join sees one row per group.
Each measure is rounded once, at the end.

The ledger prices a delivery by its courier-month's mean rating. Instead of a
window over each courier-month (one task per group) or a join back, one
aggregation sums each delivery's payout under every tier; the group's tier is
then chosen from its exact rating sum and count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder import config as C
from larder import schemas as S
from larder.functions.money import dec, money, payout, round_ratio, tier_index, tier_value, trunc2
from larder.functions.times import year_month
from larder.operators.keys import join_side, restrict_to_keys
from larder.operators.merge import merge_update_measures
from larder.operators.watermark import batch_extent, next_cursor
from larder.plans import model as M
from larder.plans import staging as stg
from larder.session import saved_rows
from larder.store import Warehouse

SETTLEMENT = "cdm_settlement_report"
LEDGER = "cdm_courier_ledger"
MART_REJECTS = "cdm_rejects"
WF_SETTLEMENT = "cdm_settlement_report_workflow"
WF_LEDGER = "cdm_courier_ledger_workflow"
MONTH = stg.MONTH
MART_SCHEMAS = {SETTLEMENT: S.SETTLEMENT, LEDGER: S.LEDGER}


# ---------------------------------------------------------------- settlement
def sales_by_day(facts: DataFrame, orders: DataFrame, timestamps: DataFrame,
                 closed: str = C.CLOSED_STATUS) -> DataFrame:
    """Sales lines of closed orders with the order's restaurant (surrogate) and date."""
    o = orders.where(F.col("order_status") == F.lit(closed)).select(
        F.col("id").alias("order_id"), F.col("restaurant_id").alias("rid"), "timestamp_id")
    t = timestamps.select(F.col("id").alias("timestamp_id"), F.col("date").alias("settlement_date"))
    f = facts.select("order_id", "count", "total_sum", "bonus_payment", "bonus_grant")
    return f.join(o, "order_id").join(t, "timestamp_id")


def settlement_rows(lines: DataFrame, restaurants: DataFrame, count: str = "units", key: str = "surrogate",
                    fee_rate=C.PROCESSING_FEE_RATE) -> DataFrame:
    """One row per restaurant and day of `sales_by_day` lines (no mart id).

    count: "units" sums item quantities, "orders" counts distinct orders.
    key: "surrogate" gives the dimension id as text, "natural" the source id.
    """
    n = F.sum("count").cast("bigint") if count == "units" else F.countDistinct("order_id").cast("bigint")
    g = lines.groupBy("rid", "settlement_date").agg(
        n.alias("orders_count"), F.sum("total_sum").alias("_total"),
        F.sum("bonus_payment").alias("_paid"), F.sum("bonus_grant").alias("_granted"))
    r = restaurants.select(F.col("id").alias("rid"), F.col("restaurant_id").alias("_natural"), "restaurant_name")
    g = g.join(r, "rid")
    fee = g["_total"] * dec(fee_rate)
    rid = F.col("rid").cast("string") if key == "surrogate" else F.col("_natural")
    return g.select(
        rid.alias("restaurant_id"), "restaurant_name", "settlement_date", "orders_count",
        money(F.col("_total")).alias("orders_total_sum"), money(F.col("_paid")).alias("orders_bonus_payment_sum"),
        money(F.col("_granted")).alias("orders_bonus_granted_sum"), money(fee).alias("order_processing_fee"),
        money(g["_total"] - fee - g["_paid"]).alias("restaurant_reward_sum"))


def negative_measure(measures: Sequence[str]) -> Column:
    return F.greatest(*[F.coalesce(F.col(m) < 0, F.lit(False)) for m in measures])


def _record_id(key: Sequence[str]) -> Column:
    return F.concat_ws("/", *[F.col(k).cast("string") for k in key]).alias("record_id")


def split_checked(rows: DataFrame, measures: Sequence[str], key: Sequence[str], mart: str):
    """(rows passing the mart's non-negative checks, reject rows (mart, record_id, reason))."""
    bad = negative_measure(measures)
    rejects = rows.where(bad).select(
        F.lit(mart).alias("mart"), _record_id(key),
        F.lit("check failed: a measure is negative").alias("reason"))
    return rows.where(~bad), rejects


def settlement_from_model(wh: Warehouse, count: str = "units", key: str = "surrogate") -> DataFrame:
    """Full settlement over the model as it stands, checked rows only."""
    lines = sales_by_day(M.side(wh, M.FCT_PRODUCT_SALES), M.side(wh, M.DM_ORDERS), M.side(wh, M.DM_TIMESTAMPS))
    rows = settlement_rows(lines, M.side(wh, M.DM_RESTAURANTS), count, key)
    return split_checked(rows, S.SETTLEMENT_MEASURES, S.SETTLEMENT_KEY, SETTLEMENT)[0]


# ---------------------------------------------------------------- ledger
def deliveries_by_month(deliveries: DataFrame, orders: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Deliveries with their courier (surrogate) and the year and month of their ORDER's time."""
    o = orders.select(F.col("id").alias("order_id"), "timestamp_id")
    t = timestamps.select(F.col("id").alias("timestamp_id"), F.col("year").alias("settlement_year"),
                          F.col("month").alias("settlement_month"))
    d = deliveries.select(F.col("courier_id").alias("cid"), "order_id", "delivery_key", "rate", "sum", "tip_sum")
    return d.join(o, "order_id").join(t, "timestamp_id")


def ledger_sums(tiers=C.COURIER_TIERS) -> list[Column]:
    """What a courier-month's pay depends on, as sums over its deliveries: they can be added up and taken back."""
    return [F.count(F.lit(1)).alias("orders_count"), F.sum("sum").alias("_total"),
            F.sum("rate").alias("_rate_sum"), F.count("rate").alias("_rate_n"), F.sum("tip_sum").alias("_tips"),
            *(F.sum(payout(F.col("sum"), dec(t.share), dec(t.minimum))).alias(f"_pay{i + 1}") for i, t in enumerate(tiers))]


def ledger_rows(deliveries: DataFrame, couriers: DataFrame, commission_on: str = "tips",
                tiers=C.COURIER_TIERS, fee_rate=C.PROCESSING_FEE_RATE, keeps=C.COURIER_KEEPS_RATE) -> DataFrame:
    """One row per courier and order month of `deliveries_by_month` rows (no mart id).

    commission_on: "tips" takes the 5% from tips only (the written rules),
    rounded; "total" takes it from payouts and tips and truncates.
    """
    sums = deliveries.groupBy("cid", "settlement_year", "settlement_month").agg(*ledger_sums(tiers))
    return priced_months(sums, couriers, commission_on, tiers, fee_rate, keeps)


def priced_months(g: DataFrame, couriers: DataFrame, commission_on: str = "tips", tiers=C.COURIER_TIERS,
                  fee_rate=C.PROCESSING_FEE_RATE, keeps=C.COURIER_KEEPS_RATE, also: Sequence[str] = ()) -> DataFrame:
    """Ledger rows from the sums of courier-months; columns named in `also` pass through."""
    tier = tier_index(F.col("_rate_sum"), F.col("_rate_n"), tiers)
    paid = F.col("_pay1")
    for i in range(1, len(tiers)):
        paid = F.when(tier == i + 1, F.col(f"_pay{i + 1}")).otherwise(paid)
    g = g.withColumn("_paid", paid)
    c = couriers.select(F.col("id").alias("cid"), F.col("courier_id").alias("_natural"), "courier_name")
    g = g.join(c, "cid")
    tips = F.coalesce(F.col("_tips"), dec(0))
    if commission_on == "tips":
        reward = money(F.col("_paid") + tips * dec(keeps))
    else:
        reward = trunc2((F.col("_paid") + tips) * dec(keeps))
    rate_avg = F.when(F.col("_rate_n") > 0, round_ratio(F.col("_rate_sum"), F.col("_rate_n")))
    return g.select(
        F.col("_natural").alias("courier_id"), "courier_name", "settlement_year", "settlement_month",
        F.col("orders_count").cast("bigint"), money(F.col("_total")).alias("orders_total_sum"),
        rate_avg.alias("rate_avg"), money(F.col("_total") * dec(fee_rate)).alias("order_processing_fee"),
        money(F.col("_paid")).alias("courier_order_sum"), money(F.col("_tips")).alias("courier_tips_sum"),
        reward.alias("courier_reward_sum"), *also)


def month_tiers(deliveries: DataFrame, couriers: DataFrame, tiers=C.COURIER_TIERS) -> DataFrame:
    """Per courier and order month: number of ratings, rating sum, rounded mean and exact tier."""
    g = deliveries.groupBy("cid", "settlement_year", "settlement_month").agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("rate").alias("_sum"), F.count("rate").alias("_n"))
    c = couriers.select(F.col("id").alias("cid"), F.col("courier_id"))
    return g.join(c, "cid").select(
        "courier_id", "settlement_year", "settlement_month", F.col("ratings").cast("bigint"),
        money(F.col("_sum")).alias("rate_sum"),
        F.when(F.col("_n") > 0, round_ratio(F.col("_sum"), F.col("_n"))).alias("rate_avg"),
        tier_index(F.col("_sum"), F.col("_n"), tiers).cast("int").alias("tier"))


def delivery_payouts(deliveries: DataFrame, couriers: DataFrame, tiers=C.COURIER_TIERS) -> DataFrame:
    """Per delivery: the courier-month's tier share and minimum, and the payout it earns.

    The group statistics (one row per courier-month) are saved before they are
    joined back to the deliveries. So Spark knows their size, and can split a
    courier-month that holds many deliveries.
    """
    keys = ["cid", "settlement_year", "settlement_month"]
    stats = deliveries.groupBy(*keys).agg(F.sum("rate").alias("_sum"), F.count("rate").alias("_n"))
    stats = saved_rows(stats.withColumn("_tier", tier_index(F.col("_sum"), F.col("_n"), tiers)), "tiers")
    share = tier_value(F.col("_tier"), "share", tiers).cast("decimal(3,2)")
    minimum = money(tier_value(F.col("_tier"), "minimum", tiers))
    c = couriers.select(F.col("id").alias("cid"), "courier_id")
    return deliveries.join(stats, keys).join(c, "cid").select(
        "delivery_key", "courier_id", "settlement_year", "settlement_month",
        share.alias("share"), minimum.alias("minimum"),
        money(payout(F.col("sum"), share, minimum)).alias("payout"))


def ledger_from_model(wh: Warehouse, commission_on: str = "tips") -> DataFrame:
    d = deliveries_by_month(M.side(wh, M.DM_DELIVERIES), M.side(wh, M.DM_ORDERS), M.side(wh, M.DM_TIMESTAMPS))
    rows = ledger_rows(d, M.side(wh, M.DM_COURIERS), commission_on)
    return split_checked(rows, S.LEDGER_MEASURES, S.LEDGER_KEY, LEDGER)[0]


# ---------------------------------------------------------------- refresh jobs
def _rejects_table(mart: str) -> str:
    return f"{MART_REJECTS}_{mart}"


def mart_rejects(wh: Warehouse) -> DataFrame:
    """(mart, record_id, reason): one row per group that is out of its mart as things stand."""
    settlement, ledger = (wh.table(_rejects_table(m), S.MART_REJECTS) for m in (SETTLEMENT, LEDGER))
    return settlement.unionByName(ledger)


def _replace_rejects(wh: Warehouse, mart: str, key: Sequence[str], recomputed: DataFrame, rejects: DataFrame) -> None:
    """Make `rejects` the groups held out among the `recomputed` ones; other held-out groups stay."""
    name = _rejects_table(mart)
    if not wh.has(name) and rejects.isEmpty():
        return
    others = wh.table(name, S.MART_REJECTS).join(join_side(recomputed.select(_record_id(key)), None), "record_id", "left_anti")
    wh.replace(name, others.select(*S.MART_REJECTS.names).unionByName(rejects))


def _write_months(wh: Warehouse, table: str, touched: DataFrame, month: Column, merge) -> None:
    """Merge into the months of mart `table` that the `touched` groups lie in, and write only those."""
    months = [r[0] for r in touched.select(month).distinct().collect()]
    merged = merge(wh.table(table, MART_SCHEMAS[table], months))
    wh.replace_parts(table, merged.withColumn(MONTH, month), MONTH, months, id_col="id")


def refresh_settlement(wh: Warehouse) -> None:
    """Bring the settlement mart up to date with new facts and with orders whose status has changed.

    Only the (restaurant, day) groups that these touch are recomputed, each
    in full from all facts, then merged on the key: measures update, the name
    and mart row id stay, and untouched rows are kept. A day that has no closed
    sales any more, or no longer passes the mart's checks, leaves it. Equal to a
    full recompute; only the touched months are written.

    Each step is pruned to what it needs, with the sizes it knows as broadcast
    bounds: the new facts' orders and times, the touched days' times, the
    touched restaurants' closed orders, and only then those orders' facts.
    """
    facts = M.table(wh, M.FCT_PRODUCT_SALES)
    saved = wh.cursor(WF_SETTLEMENT)
    cursor = int(saved) if saved else C.FIRST_ID_CURSOR
    new = facts.where(F.col("id") > F.lit(cursor))
    hi, n = batch_extent(new, "id")
    moved = wh.table(M.ORDERS_TO_RESETTLE, S.DM_ORDERS)
    moved_n = moved.count()
    if n or moved_n:
        orders, times = M.side(wh, M.DM_ORDERS), M.side(wh, M.DM_TIMESTAMPS)
        new_orders = restrict_to_keys(orders, new.select(F.col("order_id").alias("id")), ["id"], n)
        groups = new_orders.select("restaurant_id", "timestamp_id").unionByName(moved.select("restaurant_id", "timestamp_id"))
        new_times = restrict_to_keys(times, groups.select(F.col("timestamp_id").alias("id")), ["id"], n + moved_n)
        touched = groups.join(new_times.select(F.col("id").alias("timestamp_id"), "date"), "timestamp_id").select(
            F.col("restaurant_id").alias("rid"), F.col("date").alias("settlement_date")).distinct()
        touched = touched.persist(StorageLevel.MEMORY_AND_DISK)
        groups_n = touched.count()
        day_times = restrict_to_keys(times, touched.select(F.col("settlement_date").alias("date")), ["date"], groups_n)
        group_orders = restrict_to_keys(orders, touched.select(F.col("rid").alias("restaurant_id")),
                                        ["restaurant_id"], groups_n)
        group_orders = group_orders.join(join_side(day_times, groups_n).select(F.col("id").alias("timestamp_id")), "timestamp_id",
                                         "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
        orders_n = group_orders.count()
        group_facts = restrict_to_keys(facts, group_orders.select(F.col("id").alias("order_id")), ["order_id"], orders_n)
        lines = sales_by_day(group_facts, join_side(group_orders, orders_n), join_side(day_times, groups_n)).join(
            join_side(touched, groups_n), ["rid", "settlement_date"], "left_semi")
        rows = settlement_rows(lines, M.side(wh, M.DM_RESTAURANTS)).persist(StorageLevel.MEMORY_AND_DISK)
        good, rejects = split_checked(rows, S.SETTLEMENT_MEASURES, S.SETTLEMENT_KEY, SETTLEMENT)
        recomputed = touched.select(F.col("rid").cast("string").alias("restaurant_id"), "settlement_date")
        _replace_rejects(wh, SETTLEMENT, S.SETTLEMENT_KEY, recomputed, rejects)
        _write_months(wh, SETTLEMENT, touched, year_month("settlement_date"), lambda target: merge_update_measures(
            target, good, S.SETTLEMENT_KEY, S.SETTLEMENT_MEASURES, start=wh.high_id(SETTLEMENT), recomputed=recomputed))
        if moved_n:
            wh.replace(M.ORDERS_TO_RESETTLE, moved.limit(0))
        rows.unpersist()
        group_orders.unpersist()
        touched.unpersist()
    if n or saved is None:
        wh.save_cursor(WF_SETTLEMENT, "last_loaded_fact_id", str(next_cursor(cursor, hi)))


def refresh_ledger(wh: Warehouse, withdrawn: DataFrame | None = None) -> None:
    """Bring the courier ledger up to date with the deliveries added since its cursor.

    A new or late delivery can move its courier-month across a tier edge, which
    reprices every delivery of that month, so touched months are recomputed
    whole, from the months of the delivery fact that they lie in.
    `withdrawn` holds rows taken out of the delivery fact since the last
    refresh; their months are recomputed too, and one left without deliveries,
    or failing the mart's checks, leaves the ledger.
    """
    deliveries = M.table(wh, M.DM_DELIVERIES)
    saved = wh.cursor(WF_LEDGER)
    cursor = int(saved) if saved else C.FIRST_ID_CURSOR
    new = deliveries.where(F.col("id") > F.lit(cursor))
    hi, n = batch_extent(new, "id")
    moved, moved_n = new, n
    if withdrawn is not None:
        moved, moved_n = new.unionByName(withdrawn), n + withdrawn.count()
    if moved_n:
        couriers = M.side(wh, M.DM_COURIERS)
        keys = ["cid", "settlement_year", "settlement_month"]
        year, month_of_year = F.floor(F.col(MONTH) / 100).cast("int"), (F.col(MONTH) % 100).cast("int")
        touched = M.with_order_month(wh, moved, moved_n).select(
            F.col("courier_id").alias("cid"), year.alias("settlement_year"), month_of_year.alias("settlement_month")).distinct()
        touched = touched.persist(StorageLevel.MEMORY_AND_DISK)
        month = F.col("settlement_year") * 100 + F.col("settlement_month")
        months = [r[0] for r in touched.select(month).distinct().collect()]
        # The fact is stored by these months, so nothing else of a courier's history is read.
        touched_n = touched.count()
        held = restrict_to_keys(wh.table(M.DM_DELIVERIES, S.DM_DELIVERIES, months),
                                touched.select(F.col("cid").alias("courier_id")), ["courier_id"], touched_n)
        deliveries_of = deliveries_by_month(held, M.side(wh, M.DM_ORDERS), M.side(wh, M.DM_TIMESTAMPS)).join(
            join_side(touched, touched_n), keys, "left_semi")
        rows = ledger_rows(deliveries_of, couriers).persist(StorageLevel.MEMORY_AND_DISK)
        good, rejects = split_checked(rows, S.LEDGER_MEASURES, S.LEDGER_KEY, LEDGER)
        recomputed = touched.join(couriers.select(F.col("id").alias("cid"), "courier_id"), "cid").select(*S.LEDGER_KEY)
        _replace_rejects(wh, LEDGER, S.LEDGER_KEY, recomputed, rejects)
        _write_months(wh, LEDGER, touched, month.cast("int"), lambda target: merge_update_measures(
            target, good, S.LEDGER_KEY, S.LEDGER_MEASURES, start=wh.high_id(LEDGER), recomputed=recomputed))
        rows.unpersist()
        touched.unpersist()
    if n or saved is None:
        wh.save_cursor(WF_LEDGER, "last_loaded_delivery_id", str(next_cursor(cursor, hi)))
