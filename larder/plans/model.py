"""Model jobs: parse staged payloads into the snowflake's dimensions and facts.

Every builder reads the staged rows past its cursor (a staging id), rejects
malformed payloads into the quarantine table with a reason, resolves parents
by natural key, holds rows whose parent has not arrived in the pending table
(retried on every run), appends the rest insert-if-absent on their identity
with the next surrogate ids, and saves its cursor last.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder import config as C
from larder import schemas as S
from larder.functions.money import money
from larder.functions.times import (
    calendar_parts, cut_to_seconds, ntz, object_id_period, parse_ts_iso, parse_ts_strict, year_month,
)
from larder.operators.keys import all_resolved_per_group, join_side, lookup_surrogate, restrict_to_keys
from larder.operators.merge import merge_insert_if_absent, reduce_earliest
from larder.operators.payloads import explode_lines, first_reason, parse_payload, payload_checks
from larder.operators.watermark import batch_extent, next_cursor
from larder.plans import staging as stg
from larder.plans.bookkeeping import pending_of, quarantine, replace_pending
from larder.sources.cursors import scan_staged_delta, scan_typed_events
from larder.store import Warehouse

DM_USERS = "dm_users"
DM_RESTAURANTS = "dm_restaurants"
DM_PRODUCTS = "dm_products"
DM_TIMESTAMPS = "dm_timestamps"
DM_ORDERS = "dm_orders"
DM_COURIERS = "dm_couriers"
FCT_PRODUCT_SALES = "fct_product_sales"
DM_DELIVERIES = "dm_deliveries"
CORRECTED_DELIVERIES = "dm_deliveries_corrected"
ORDERS_TO_RESETTLE = "dm_orders_to_resettle"

TABLE_SCHEMAS = {
    DM_USERS: S.DM_USERS,
    DM_RESTAURANTS: S.DM_RESTAURANTS,
    DM_PRODUCTS: S.DM_PRODUCTS,
    DM_TIMESTAMPS: S.DM_TIMESTAMPS,
    DM_ORDERS: S.DM_ORDERS,
    DM_COURIERS: S.DM_COURIERS,
    FCT_PRODUCT_SALES: S.FCT_PRODUCT_SALES,
    DM_DELIVERIES: S.DM_DELIVERIES,
}


def table(wh: Warehouse, name: str) -> DataFrame:
    return wh.table(name, TABLE_SCHEMAS[name])


def side(wh: Warehouse, name: str) -> DataFrame:
    """A model table as one side of a join: its highest id tells whether it is small enough to broadcast."""
    return join_side(table(wh, name), wh.high_id(name))


class _Delta:
    """Staged rows past a builder's cursor, plus the cursor bookkeeping."""

    def __init__(self, wh: Warehouse, staged: DataFrame, workflow_key: str, rows: DataFrame | None = None,
                 also: DataFrame | None = None):
        self.wh, self.key = wh, workflow_key
        saved = wh.cursor(workflow_key)
        self.cursor = int(saved) if saved else C.FIRST_ID_CURSOR
        self.known = saved is not None
        self.rows = scan_staged_delta(staged, self.cursor) if rows is None else rows
        if also is not None:
            self.rows = self.rows.unionByName(also.select(*staged.columns)).dropDuplicates(["id"])
        self.hi, self.n = batch_extent(self.rows, "id")
        self.waiting = 0

    def count_pending(self, target: str) -> int:
        """Count the records pending for `target`; they join this run's candidates."""
        self.waiting = pending_of(self.wh, target).count()
        return self.waiting

    @property
    def bound(self) -> int:
        """Upper bound on the records this run looks at: the delta plus the pending ones."""
        return self.n + self.waiting

    def with_pending(self, target: str, key: str, staged: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """The delta plus the staged rows of records pending for `target` (re-read as staged now).

        `staged` takes the waiting records (record_id) and returns the staged rows of
        the folders that hold them, so a retry does not read the whole staging table.
        """
        waiting = pending_of(self.wh, target).select("record_id").distinct()
        if not self.waiting:
            return self.rows
        rows = staged(waiting).select(*self.rows.columns)
        again = waiting.select(F.col("record_id").cast(rows.schema[key].dataType).alias(key))
        return self.rows.unionByName(rows.join(join_side(again, self.waiting), key, "left_semi")).dropDuplicates([key])

    def done(self) -> None:
        if self.n or not self.known:
            self.wh.save_cursor(self.key, C.CURSOR_ID, str(next_cursor(self.cursor, self.hi)))


def _staged_orders(wh: Warehouse, records: DataFrame, id_col: str = "record_id") -> DataFrame:
    """Staged orders of the creation periods of some order ids."""
    return wh.table(stg.STG_ORDERS, S.STAGED_DOCUMENTS, stg.periods_of(records, id_col))


def orders_of(wh: Warehouse, records: DataFrame, id_col: str) -> DataFrame:
    """Loaded orders of the creation periods of some order ids."""
    return wh.table(DM_ORDERS, S.DM_ORDERS, stg.periods_of(records, id_col))


def _persist_counted(marked: DataFrame) -> tuple[DataFrame, int, int]:
    """Persist parsed rows and count (rejected, accepted) in the same pass that fills the cache."""
    marked = marked.persist(StorageLevel.MEMORY_AND_DISK)
    row = marked.agg(F.count(F.col("reason")).alias("bad"), F.count(F.lit(1)).alias("all")).first()
    return marked, int(row["bad"]), int(row["all"]) - int(row["bad"])


def _reject(marked: DataFrame, target: str, record_id) -> DataFrame:
    return marked.where(F.col("reason").isNotNull()).select(
        F.lit(target).alias("target"), record_id.cast("string").alias("record_id"), "reason")


def _append_new(wh: Warehouse, name: str, rows: DataFrame, key, bound: int | None, order=None,
                restrict_on=None) -> None:
    """Append the rows whose identity is new, numbered after the table's recorded high id.

    `bound` limits the distinct `restrict_on` values (default: the identity) in
    `rows`, so the table's keys are pruned to the batch before the anti-join.
    """
    fresh = merge_insert_if_absent(table(wh, name), rows, key, id_col="id", id_order=order, batch_rows=bound,
                                   restrict_on=restrict_on, start=wh.high_id(name))
    if name == DM_ORDERS:
        wh.append_parts(name, fresh.withColumn(stg.PERIOD, object_id_period("order_key", stg.PERIOD_DAYS)), stg.PERIOD, id_col="id")
    elif name == DM_DELIVERIES:
        wh.append_parts(name, with_order_month(wh, fresh, bound), stg.MONTH, id_col="id")
    else:
        wh.append(name, fresh, skip_empty=True, id_col="id")


def build_users(wh: Warehouse) -> None:
    """User dimension: `_id, name, login` copied exactly; identity user_id."""
    d = _Delta(wh, wh.table(stg.STG_USERS, S.ENVELOPE), C.WF_DM_USERS)
    if d.n:
        p = parse_payload(d.rows, "object_value", S.USER_PAYLOAD)
        marked = p.withColumn("reason", first_reason(payload_checks("p", ["_id", "name", "login"])))
        marked, bad, good = _persist_counted(marked)
        quarantine(wh, _reject(marked, DM_USERS, F.col("object_id")), known_empty=not bad)
        rows = marked.where(F.col("reason").isNull()).select(
            F.col("p._id").alias("user_id"), F.col("p.name").alias("user_name"),
            F.col("p.login").alias("user_login"), F.col("id").alias("_sid"))
        _append_new(wh, DM_USERS, reduce_earliest(rows, "user_id", "_sid").drop("_sid"), "user_id", d.bound)
        marked.unpersist()
    d.done()


def build_restaurants(wh: Warehouse) -> None:
    """Restaurant dimension, active from the payload's update_ts; identity restaurant_id."""
    d = _Delta(wh, wh.table(stg.STG_RESTAURANTS, S.ENVELOPE), C.WF_DM_RESTAURANTS)
    if d.n:
        p = parse_payload(d.rows, "object_value", S.RESTAURANT_PAYLOAD)
        active_from = parse_ts_strict("p.update_ts")
        checks = payload_checks("p", ["_id", "name", "update_ts"]) + [
            (active_from.isNotNull(), "update_ts is not yyyy-MM-dd HH:mm:ss")]
        marked = p.withColumn("reason", first_reason(checks)).withColumn("active_from", active_from)
        marked, bad, good = _persist_counted(marked)
        quarantine(wh, _reject(marked, DM_RESTAURANTS, F.col("object_id")), known_empty=not bad)
        rows = marked.where(F.col("reason").isNull()).select(
            F.col("p._id").alias("restaurant_id"), F.col("p.name").alias("restaurant_name"),
            "active_from", ntz(C.ACTIVE_TO).alias("active_to"), F.col("id").alias("_sid"))
        _append_new(wh, DM_RESTAURANTS, reduce_earliest(rows, "restaurant_id", "_sid").drop("_sid"), "restaurant_id",
                    d.bound)
        marked.unpersist()
    d.done()


def build_products(wh: Warehouse) -> None:
    """Product dimension: one row per menu item of each loaded restaurant.

    Items are checked one by one (a bad item is quarantined as
    `<restaurant object_id>/<position>`); the first element of a menu wins.
    """
    d = _Delta(wh, wh.table(stg.STG_RESTAURANTS, S.ENVELOPE), C.WF_DM_PRODUCTS)
    if d.n:
        p = parse_payload(d.rows, "object_value", S.RESTAURANT_PAYLOAD).where(~F.col("p_malformed"))
        loaded = lookup_surrogate(p, side(wh, DM_RESTAURANTS), "p._id", "restaurant_id", "rid", probe_rows=d.bound)
        lines = explode_lines(loaded.where(F.col("rid").isNotNull()), "p.menu")
        checks = [
            (F.col("item._id").isNotNull(), "missing, null or of the wrong type: menu._id"),
            (F.col("item.name").isNotNull(), "missing, null or of the wrong type: menu.name"),
            (F.col("item.price").isNotNull(), "missing, null or of the wrong type: menu.price"),
            (F.col("item.price") >= 0, "check failed: product_price >= 0"),
        ]
        marked, bad, good = _persist_counted(lines.withColumn("reason", first_reason(checks)))
        record = F.concat_ws("/", "object_id", F.col("position").cast("string"))
        quarantine(wh, _reject(marked, DM_PRODUCTS, record), known_empty=not bad)
        rows = marked.where(F.col("reason").isNull()).select(
            F.col("rid").alias("restaurant_id"), F.col("item._id").alias("product_id"),
            F.col("item.name").alias("product_name"), money(F.col("item.price")).alias("product_price"),
            parse_ts_strict("p.update_ts").alias("active_from"), ntz(C.ACTIVE_TO).alias("active_to"),
            "position")
        first = reduce_earliest(rows, ["restaurant_id", "product_id"], "position").drop("position")
        _append_new(wh, DM_PRODUCTS, first, ["restaurant_id", "product_id"], d.bound, restrict_on=["restaurant_id"])
        marked.unpersist()
    d.done()


def build_timestamps(wh: Warehouse, also: DataFrame | None = None) -> None:
    """Calendar dimension: one row per distinct valid order time, whatever the order's status.

    `also` adds staged orders to read besides those past the cursor.
    """
    d = _Delta(wh, wh.table(stg.STG_ORDERS, S.ENVELOPE), C.WF_DM_TIMESTAMPS, also=also)
    if d.n:
        p = parse_payload(d.rows, "object_value", S.ORDER_DATE_PAYLOAD)
        ts = parse_ts_strict("p.date")
        checks = payload_checks("p", ["date"]) + [
            (ts.isNotNull(), "date is not yyyy-MM-dd HH:mm:ss"),
            (F.year(ts).between(C.MIN_YEAR, C.MAX_YEAR), f"year outside {C.MIN_YEAR}..{C.MAX_YEAR}"),
        ]
        marked = p.withColumn("reason", first_reason(checks)).withColumn("ts", ts)
        marked, bad, good = _persist_counted(marked)
        quarantine(wh, _reject(marked, DM_TIMESTAMPS, F.col("object_id")), known_empty=not bad)
        times = marked.where(F.col("reason").isNull()).select("ts").distinct()
        rows = times.select("ts", *[c.alias(n) for n, c in calendar_parts("ts").items()])
        _append_new(wh, DM_TIMESTAMPS, rows, "ts", d.bound)
        marked.unpersist()
    d.done()


def judged_orders(staged: DataFrame) -> DataFrame:
    """Staged orders with their payload `p` and the reason why it cannot be loaded, if there is one."""
    p = parse_payload(staged, "object_value", S.ORDER_PAYLOAD)
    checks = payload_checks("p", ["_id", "final_status", "date", "restaurant.id", "user.id"])
    checks.append((parse_ts_strict("p.date").isNotNull(), "date is not yyyy-MM-dd HH:mm:ss"))
    return p.withColumn("reason", first_reason(checks))


def build_orders(wh: Warehouse, also: DataFrame | None = None) -> None:
    """Order dimension: resolve restaurant, time and user; hold the rest as pending.

    Pending orders are re-read from staging each run, so the version loaded is
    the one staged when the last parent arrives. `also` adds staged orders to read
    besides those past the cursor.
    """
    target = DM_ORDERS
    d = _Delta(wh, wh.table(stg.STG_ORDERS, S.ENVELOPE), C.WF_DM_ORDERS, also=also)
    if d.count_pending(target) or d.n:
        cand = d.with_pending(target, "object_id", lambda waiting: _staged_orders(wh, waiting))
        marked, bad, good = _persist_counted(judged_orders(cand))
        quarantine(wh, _reject(marked, target, F.col("object_id")), known_empty=not bad)
        ok = marked.where(F.col("reason").isNull())
        ok = lookup_surrogate(ok, side(wh, DM_RESTAURANTS), "p.restaurant.id", "restaurant_id", "rid",
                              probe_rows=d.bound)
        ok = lookup_surrogate(ok, side(wh, DM_TIMESTAMPS), parse_ts_strict("p.date"), "ts", "tid", probe_rows=d.bound)
        ok = lookup_surrogate(ok, side(wh, DM_USERS), "p.user.id", "user_id", "uid", probe_rows=d.bound)
        missing = F.array_compact(F.array(
            F.when(F.col("rid").isNull(), F.lit("restaurant")),
            F.when(F.col("tid").isNull(), F.lit("timestamp")),
            F.when(F.col("uid").isNull(), F.lit("user"))))
        ok = ok.withColumn("missing", missing).persist(StorageLevel.MEMORY_AND_DISK)
        rows = ok.where(F.size("missing") == 0).select(
            F.col("uid").alias("user_id"), F.col("rid").alias("restaurant_id"), F.col("tid").alias("timestamp_id"),
            F.col("p._id").alias("order_key"), F.col("p.final_status").alias("order_status"))
        _append_new(wh, target, rows, "order_key", d.bound)
        held = ok.where(F.size("missing") > 0).select(F.col("object_id").alias("record_id"),
                                                      F.explode("missing").alias("missing"))
        replace_pending(wh, target, held)
        ok.unpersist()
        marked.unpersist()
    d.done()


def carry_order_status(wh: Warehouse, changed: DataFrame) -> None:
    """Give loaded orders the status of their newest staged version, `changed`; all else stays.

    A version that the order builder would reject changes nothing. Orders whose status
    moves are noted in `ORDERS_TO_RESETTLE` first, so that their restaurant days are
    settled anew even if the run stops in between. Only the creation periods of
    these orders are rewritten.
    """
    news = judged_orders(changed).where(F.col("reason").isNull()).select(
        F.col("p._id").alias("order_key"), F.col("p.final_status").alias("new_status"))
    loaded = orders_of(wh, changed, "object_id").join(news, "order_key")
    moved = loaded.where(F.col("order_status") != F.col("new_status")).persist(StorageLevel.MEMORY_AND_DISK)
    if wh.append(ORDERS_TO_RESETTLE, moved.select(*S.DM_ORDERS.names), skip_empty=True):
        periods = stg.periods_of(moved, "order_key")
        orders = wh.table(DM_ORDERS, S.DM_ORDERS, periods).join(moved.select("order_key", "new_status"), "order_key", "left")
        orders = orders.withColumn("order_status", F.coalesce("new_status", "order_status")).select(
            *S.DM_ORDERS.names, object_id_period("order_key", stg.PERIOD_DAYS).alias(stg.PERIOD))
        wh.replace_parts(DM_ORDERS, orders, stg.PERIOD, periods, id_col="id")
    moved.unpersist()


def build_couriers(wh: Warehouse) -> None:
    """Courier dimension from staged snapshots, active from the load time cut to seconds."""
    d = _Delta(wh, wh.table(stg.STG_COURIERS, S.ENVELOPE), C.WF_DM_COURIERS)
    if d.n:
        p = parse_payload(d.rows, "object_value", S.COURIER_PAYLOAD)
        marked = p.withColumn("reason", first_reason(payload_checks("p", ["_id", "name"])))
        marked, bad, good = _persist_counted(marked)
        quarantine(wh, _reject(marked, DM_COURIERS, F.col("object_id")), known_empty=not bad)
        rows = marked.where(F.col("reason").isNull()).select(
            F.col("p._id").alias("courier_id"), F.col("p.name").alias("courier_name"),
            cut_to_seconds("update_ts").alias("active_from"), ntz(C.ACTIVE_TO).alias("active_to"),
            F.col("id").alias("_sid"))
        _append_new(wh, DM_COURIERS, reduce_earliest(rows, "courier_id", "_sid").drop("_sid"), "courier_id", d.bound)
        marked.unpersist()
    d.done()


# Fields of a sales line that must not be negative.
NON_NEGATIVE_LINE_FIELDS = ("price", "quantity", "product_cost", "bonus_payment", "bonus_grant")


def _field_is_null(field: str):
    return lambda x: x[field].isNull()


def _field_is_negative(field: str):
    return lambda x: x[field] < 0


def sales_event_checks(alias: str = "p") -> list:
    """Quarantine checks of a bonus transaction, in the order reasons are reported."""
    lines = F.col(f"{alias}.product_payments")
    checks = payload_checks(alias, ["user_id", "order_id", "order_date", "product_payments"])
    checks.append((parse_ts_strict(f"{alias}.order_date").isNotNull(), "order_date is not yyyy-MM-dd HH:mm:ss"))
    for f in S.PRODUCT_PAYMENT_FIELDS:
        checks.append((~F.exists(lines, _field_is_null(f)), f"missing, null or of the wrong type: product_payments.{f}"))
    for f in NON_NEGATIVE_LINE_FIELDS:
        checks.append((~F.exists(lines, _field_is_negative(f)), f"check failed: {f} >= 0"))
    return checks


def judged_events(events: DataFrame) -> DataFrame:
    """Outbox events with their payload `p` and the reason why they cannot be loaded, if there is one."""
    return parse_payload(events, "event_value", S.SALES_EVENT).withColumn("reason", first_reason(sales_event_checks()))


def resolve_sales(events: DataFrame, orders: DataFrame, products: DataFrame, bound: int | None = None):
    """(lines ready to load, held (record_id, missing)) of well-formed sales events.

    An event loads only if its order and every one of its products resolve; a
    product id resolves across restaurants to its highest product id. An event
    with no lines is loaded with no rows once its order resolves.
    """
    ev = lookup_surrogate(events, orders, "p.order_id", "order_key", "oid", probe_rows=bound)
    lines = explode_lines(ev, "p.product_payments")
    lines = lookup_surrogate(lines, products, "item.product_id", "product_id", "pid", pick="max")
    lines = lines.withColumn("_all", all_resolved_per_group(F.col("pid").isNotNull(), ["id"]))
    ready = lines.where(F.col("oid").isNotNull() & F.col("_all"))
    held_order = ev.where(F.col("oid").isNull()).select(F.col("id").alias("record_id"), F.lit("order").alias("missing"))
    held_product = lines.where(F.col("pid").isNull()).select(
        F.col("id").alias("record_id"), F.lit("product").alias("missing")).distinct()
    return ready, held_order.unionByName(held_product)


def sales_fact_rows(ready: DataFrame) -> DataFrame:
    """Fact columns of resolved lines; cost is copied, never recomputed."""
    return ready.select(
        F.col("pid").alias("product_id"), F.col("oid").alias("order_id"),
        F.col("item.quantity").cast("int").alias("count"), money(F.col("item.price")).alias("price"),
        money(F.col("item.product_cost")).alias("total_sum"),
        money(F.col("item.bonus_payment")).alias("bonus_payment"),
        money(F.col("item.bonus_grant")).alias("bonus_grant"),
        F.col("id").alias("event_id"), F.col("position").cast("int").alias("position"))


def build_product_sales(wh: Warehouse, also: DataFrame | None = None) -> None:
    """Sales fact: one row per line of each resolved bonus transaction; identity (event, position).

    `also` adds outbox rows to consider besides those past the cursor (a
    stream's micro-batch, whose ids may be below the cursor).
    """
    target = FCT_PRODUCT_SALES
    staged = wh.table(stg.STG_EVENTS, S.OUTBOX)
    saved = wh.cursor(C.WF_FCT_SALES)
    cursor = int(saved) if saved else C.FIRST_ID_CURSOR
    rows = scan_typed_events(staged, C.SALES_EVENT_TYPE, cursor)
    if also is not None:
        extra = also.select(*S.OUTBOX.names).where(F.col("event_type") == F.lit(C.SALES_EVENT_TYPE))
        rows = rows.unionByName(extra).dropDuplicates(["id"])
    d = _Delta(wh, staged, C.WF_FCT_SALES, rows=rows)
    if d.count_pending(target) or d.n:
        cand = d.with_pending(target, "id", lambda waiting: wh.table(
            stg.STG_EVENTS, S.OUTBOX, stg.id_blocks_of(waiting, "record_id")))
        marked, bad, good = _persist_counted(judged_events(cand))
        quarantine(wh, _reject(marked, target, F.col("id")), known_empty=not bad)
        ready, held = resolve_sales(marked.where(F.col("reason").isNull()), side(wh, DM_ORDERS),
                                    side(wh, DM_PRODUCTS), d.bound)
        _append_new(wh, target, sales_fact_rows(ready), ["event_id", "position"], d.bound, restrict_on=["event_id"])
        replace_pending(wh, target, held)
        marked.unpersist()
    d.done()


def with_order_month(wh: Warehouse, rows: DataFrame, bound: int | None) -> DataFrame:
    """rows (with order_id) and the month of their order, in which their courier is paid."""
    orders = restrict_to_keys(side(wh, DM_ORDERS), rows.select(F.col("order_id").alias("id")), ["id"], bound)
    times = side(wh, DM_TIMESTAMPS).select(F.col("id").alias("timestamp_id"), year_month("ts").alias(stg.MONTH))
    months = orders.select(F.col("id").alias("order_id"), "timestamp_id").join(times, "timestamp_id").drop("timestamp_id")
    return rows.join(join_side(months, bound), "order_id").select(*rows.columns, stg.MONTH)


def note_corrected_deliveries(wh: Warehouse, feed: DataFrame) -> None:
    """Record the deliveries that a later fetch in `feed` changes, with the fact rows of the older one.

    Runs before `feed` is staged. The record is committed on its own, so a load
    that stops half-way and is replayed still withdraws these rows and
    recomputes the courier-months they counted in. A delivery without a fact row
    is recorded with its key alone.
    """
    n = feed.count()
    months = stg.delivery_months(wh, feed, n)
    changed = stg.latest_deliveries(wh, feed, n, months).where(F.col("object_value") != F.col("staged_value"))
    changed = changed.select(F.col("object_id").alias("delivery_key"))
    loaded = restrict_to_keys(table(wh, DM_DELIVERIES), changed, ["delivery_key"], n)
    wh.append(CORRECTED_DELIVERIES, changed.join(join_side(loaded, n), "delivery_key", "left").select(*S.DM_DELIVERIES.names),
              skip_empty=True)


def corrected_deliveries(wh: Warehouse) -> DataFrame:
    """Fact rows of deliveries changed by a later fetch and not yet settled anew."""
    return wh.table(CORRECTED_DELIVERIES, S.DM_DELIVERIES)


def withdraw_corrected_deliveries(wh: Warehouse) -> None:
    """Take corrected deliveries out of the fact and hold them as pending, so the next build loads them as staged.

    Only the months of their orders are rewritten.
    """
    corrected = corrected_deliveries(wh)
    keys = corrected.select("delivery_key").distinct()
    if keys.isEmpty():
        return
    again = keys.select(F.col("delivery_key").alias("record_id"), F.lit("later fetch").alias("missing"))
    replace_pending(wh, DM_DELIVERIES, pending_of(wh, DM_DELIVERIES).unionByName(again))
    dated = with_order_month(wh, corrected.where(F.col("order_id").isNotNull()), corrected.count())
    months = [r[0] for r in dated.select(stg.MONTH).distinct().collect()]
    if months:
        rest = wh.table(DM_DELIVERIES, S.DM_DELIVERIES, months).join(keys, "delivery_key", "left_anti")
        wh.replace_parts(DM_DELIVERIES, with_order_month(wh, rest.select(*S.DM_DELIVERIES.names), None), stg.MONTH, months, id_col="id")


def forget_corrected_deliveries(wh: Warehouse) -> None:
    """Clear the record of corrections once the ledger has taken them in."""
    rows = corrected_deliveries(wh)
    if not rows.isEmpty():
        wh.replace(CORRECTED_DELIVERIES, rows.limit(0))


def judged_deliveries(staged: DataFrame) -> DataFrame:
    """Staged deliveries with their payload `p`, time `ts`, and the reason why they cannot be loaded, if there is one."""
    p = parse_payload(staged, "object_value", S.DELIVERY_PAYLOAD)
    ts = parse_ts_iso("p.delivery_ts")
    fields = ["delivery_id", "order_id", "courier_id", "delivery_ts", "address", "rate", "sum", "tip_sum"]
    checks = payload_checks("p", fields) + [(ts.isNotNull(), "delivery_ts is not an ISO time")]
    return p.withColumn("reason", first_reason(checks)).withColumn("ts", ts)


def build_deliveries(wh: Warehouse) -> None:
    """Delivery fact: resolve courier and order; two deliveries of one order give two rows."""
    target = DM_DELIVERIES
    staged = wh.table(stg.STG_DELIVERIES, S.ENVELOPE)
    d = _Delta(wh, staged, C.WF_DM_DELIVERIES)
    if d.count_pending(target) or d.n:
        cand = d.with_pending(target, "object_id", lambda waiting: wh.table(
            stg.STG_DELIVERIES, S.ENVELOPE, stg.delivery_months(wh, waiting, d.waiting, "record_id")))
        marked, bad, good = _persist_counted(judged_deliveries(cand))
        quarantine(wh, _reject(marked, target, F.col("object_id")), known_empty=not bad)
        ok = marked.where(F.col("reason").isNull())
        ok = lookup_surrogate(ok, side(wh, DM_COURIERS), "p.courier_id", "courier_id", "cid", probe_rows=d.bound)
        ok = lookup_surrogate(ok, side(wh, DM_ORDERS), "p.order_id", "order_key", "oid", probe_rows=d.bound)
        missing = F.array_compact(F.array(
            F.when(F.col("cid").isNull(), F.lit("courier")), F.when(F.col("oid").isNull(), F.lit("order"))))
        ok = ok.withColumn("missing", missing).persist(StorageLevel.MEMORY_AND_DISK)
        rows = ok.where(F.size("missing") == 0).select(
            F.col("p.delivery_id").alias("delivery_key"), F.col("cid").alias("courier_id"),
            F.col("ts").alias("delivery_ts"), F.col("oid").alias("order_id"), F.col("p.address").alias("address"),
            money(F.col("p.rate")).alias("rate"), money(F.col("p.sum")).alias("sum"),
            money(F.col("p.tip_sum")).alias("tip_sum"))
        _append_new(wh, target, rows, "delivery_key", d.bound)
        held = ok.where(F.size("missing") > 0).select(F.col("object_id").alias("record_id"),
                                                      F.explode("missing").alias("missing"))
        replace_pending(wh, target, held)
        ok.unpersist()
        marked.unpersist()
    d.done()


# Builders in dependency order: parents before the rows that refer to them.
BUILDERS = (
    build_restaurants, build_products, build_timestamps, build_users,
    build_orders, build_couriers, build_product_sales, build_deliveries,
)
