"""Monthly payments to couriers: each pays what is known by then, less what has been paid.

Late deliveries and edited ratings change what a courier earned in a month that is
already paid. The difference, which can be negative, comes with the next payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder import schemas as S
from larder.operators.keys import lookup_surrogate
from larder.operators.merge import reduce_latest
from larder.plans import marts as MT
from larder.plans import model as M
from larder.plans import staging as stg
from larder.session import saved_rows
from larder.store import Warehouse

PAYMENTS = "courier_payments"
MONTHS = ["cid", "settlement_year", "settlement_month"]


def earned_by_run(wh: Warehouse, feed: DataFrame) -> DataFrame:
    """courier_id, order month, payout_date and earned_sum: each courier-month's reward whenever a run knows something new.

    A delivery counts from the run that first knows a version of it until the run that
    knows the next one. So every version is added once and taken back at most once,
    and running sums give each courier-month as every run sees it, in one pass.
    """
    known = feed.withColumn("payout_date", F.add_months(F.trunc("fetched_at", "month"), 1))
    versions = reduce_latest(known, ["delivery_id", "payout_date"], "fetched_at")
    replaced = F.lead("payout_date").over(Window.partitionBy("delivery_id").orderBy("payout_date"))
    versions = versions.withColumn("until", replaced)
    staged = stg.delivery_envelopes(versions, also=["payout_date", "until"])
    good = M.judged_deliveries(staged).where("reason IS NULL")
    good = lookup_surrogate(good, M.side(wh, M.DM_COURIERS), "p.courier_id", "courier_id", "cid")
    good = lookup_surrogate(good, M.side(wh, M.DM_ORDERS), "p.order_id", "order_key", "oid").where("cid IS NOT NULL AND oid IS NOT NULL")
    columns = {"order_id": F.col("oid"), **{c: F.col(f"p.{c}").cast(S.MONEY) for c in ("rate", "sum", "tip_sum")}}
    turns = F.array(F.struct(F.col("payout_date"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("payout_date"), F.lit(-1).alias("sign")))
    parts = good.select("cid", *(value.alias(name) for name, value in columns.items()), F.inline(turns)).where("payout_date IS NOT NULL")
    orders = M.side(wh, M.DM_ORDERS).select(F.col("id").alias("order_id"), "timestamp_id")
    times = M.side(wh, M.DM_TIMESTAMPS).select(
        F.col("id").alias("timestamp_id"), F.col("year").alias("settlement_year"), F.col("month").alias("settlement_month"))
    sums = parts.join(orders, "order_id").join(times, "timestamp_id").groupBy(*MONTHS, "payout_date", "sign").agg(*MT.ledger_sums())
    names = [c for c in sums.columns if c not in (*MONTHS, "payout_date", "sign")]
    changes = sums.groupBy(*MONTHS, "payout_date").agg(*(
        F.sum(F.when(F.col("sign") > 0, F.col(n)).otherwise(-F.col(n))).alias(n) for n in names))
    so_far = Window.partitionBy(*MONTHS).orderBy("payout_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    as_seen = changes.select(*MONTHS, "payout_date", *(F.sum(n).over(so_far).alias(n) for n in names))
    priced = MT.priced_months(as_seen, M.side(wh, M.DM_COURIERS), also=["payout_date"])
    # A courier-month without deliveries, or one that the ledger would not take, has earned nothing.
    in_ledger = (F.col("orders_count") > 0) & ~MT.negative_measure(S.LEDGER_MEASURES)
    return priced.select("courier_id", "settlement_year", "settlement_month", "payout_date",
                         F.when(in_ledger, F.col("courier_reward_sum")).otherwise(F.lit(0)).cast(S.MONEY).alias("earned_sum"))


def pay_couriers(wh: Warehouse, feed: DataFrame) -> DataFrame:
    """Write the payments of every pay day that the feed covers and that is not paid yet, oldest first; returns all payments.

    A pay day follows each month in which deliveries were fetched.
    """
    earned = saved_rows(earned_by_run(wh, feed), "earned")
    done = {r[0] for r in wh.table(PAYMENTS, S.PAYMENTS).select("payout_date").distinct().collect()}
    key = ["courier_id", "settlement_year", "settlement_month"]
    # One value for each month.
    for day in sorted(r[0] for r in earned.select("payout_date").distinct().collect()):
        if day in done:
            continue
        paid = wh.table(PAYMENTS, S.PAYMENTS).groupBy(*key).agg(F.sum("payment_sum").alias("paid_before"))
        due = earned.where(F.col("payout_date") == F.lit(day)).join(paid, key, "left").withColumn(
            "paid_before", F.coalesce("paid_before", F.lit(0)).cast(S.MONEY))
        due = due.withColumn("payment_sum", (F.col("earned_sum") - F.col("paid_before")).cast(S.MONEY)).where("payment_sum != 0")
        wh.append(PAYMENTS, due.select(*S.PAYMENTS.names), skip_empty=True)
    return wh.table(PAYMENTS, S.PAYMENTS)
