"""Reports on the bonus system: the rank each user holds, and its agreement with the order system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder import config as C
from larder import schemas as S
from larder.operators.merge import reduce_latest
from larder.operators.payloads import parse_payload
from larder.sources.tables import read_source

RANK_EVENT = S.struct(("user_id", S.T.LongType()), ("rank_id", S.T.LongType()))
PAYMENT = S.struct(("product_cost", S.WIDE), ("bonus_payment", S.WIDE))
PAYMENT_EVENT = S.struct(("order_id", S.T.StringType()), ("product_payments", S.T.ArrayType(PAYMENT)))
BALANCE_EVENT = S.struct(("user_id", S.T.LongType()), ("balance", S.WIDE))
ORDER_AMOUNTS = S.struct(("final_status", S.T.StringType()), ("cost", S.WIDE), ("bonus_payment", S.WIDE))


def rank_of_bonus_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each bonus-system user with the rank last reached and the bonus percentage that it earns.

    The latest event decides, not the last to arrive. Ranks with a negative
    percentage are not in force, so their name and percentage stay empty.
    """
    outbox = read_source(spark, source_dir, "bonus_outbox").where(F.col("event_type") == "user_rank")
    events = parse_payload(outbox, "event_value", RANK_EVENT).where(
        ~F.col("p_malformed") & F.col("p.user_id").isNotNull() & F.col("p.rank_id").isNotNull())
    latest = events.groupBy(F.col("p.user_id").alias("user_id")).agg(
        F.max(F.struct("event_ts", "id", F.col("p.rank_id").alias("rank_id"))).alias("last"))
    ranks = read_source(spark, source_dir, "bonus_ranks").where("bonus_percent >= 0").select(
        F.col("id").alias("rank_id"), F.col("name").alias("rank_name"), "bonus_percent")
    users = read_source(spark, source_dir, "bonus_users").select(F.col("id").alias("user_id"), "order_user_id")
    held = users.join(latest, "user_id", "left").select(
        "user_id", "order_user_id", F.col("last.rank_id").alias("rank_id"), F.col("last.event_ts").alias("ranked_at"))
    return held.join(ranks, "rank_id", "left").select(
        "user_id", "order_user_id", "rank_id", "rank_name", "bonus_percent", "ranked_at")


def order_bonus_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed orders without a bonus event, events of unknown orders, and amounts that disagree.

    The settlement pays an order only through its bonus event, so these are the
    orders that a restaurant is not paid for, or not paid the right sum.
    """
    docs = reduce_latest(read_source(spark, source_dir, "order_docs"), "object_id", "update_ts")
    orders = parse_payload(docs, "doc", ORDER_AMOUNTS).select(
        F.col("object_id").alias("order_id"), F.lit(True).alias("known"),
        F.coalesce(F.col("p.final_status") == C.CLOSED_STATUS, F.lit(False)).alias("closed"),
        F.coalesce("p.cost", F.lit(0)).alias("cost"), F.coalesce("p.bonus_payment", F.lit(0)).alias("paid"))
    outbox = read_source(spark, source_dir, "bonus_outbox").where(F.col("event_type") == C.SALES_EVENT_TYPE)
    events = parse_payload(outbox, "event_value", PAYMENT_EVENT).where(
        ~F.col("p_malformed") & F.col("p.order_id").isNotNull() & F.col("p.product_payments").isNotNull())
    sums = events.select(F.col("p.order_id").alias("order_id"), F.explode_outer("p.product_payments").alias("line")).groupBy("order_id").agg(
        F.coalesce(F.sum("line.product_cost"), F.lit(0)).alias("event_cost"),
        F.coalesce(F.sum("line.bonus_payment"), F.lit(0)).alias("event_paid"))
    both = orders.join(sums, "order_id", "full")

    def issue(name: str, when, order_amount, event_amount):
        amounts = [F.lit(a).cast(S.MONEY) if a is None else F.col(a).cast(S.MONEY) for a in (order_amount, event_amount)]
        return F.when(when, F.struct(F.lit(name).alias("issue"), amounts[0].alias("order_amount"), amounts[1].alias("event_amount")))

    named, settled = F.col("event_cost").isNotNull(), F.col("closed") & F.col("event_cost").isNotNull()
    issues = F.array_compact(F.array(
        issue("closed_without_event", F.col("closed") & ~named, "cost", None),
        issue("event_without_order", F.col("known").isNull(), None, "event_cost"),
        issue("cost_differs", settled & (F.col("cost") != F.col("event_cost")), "cost", "event_cost"),
        issue("bonus_payment_differs", settled & (F.col("paid") != F.col("event_paid")), "paid", "event_paid")))
    return both.select("order_id", F.inline(issues)).select("issue", "order_id", "order_amount", "event_amount")


def month_end_balances(events: DataFrame) -> DataFrame:
    """Users and the sum of their balances at each month's end, from (user_id, balance, event_ts, id).

    A balance stands until the user's next event. So each user adds to the sum only what
    changes, in the months that have an event of that user, and the months' changes add up.
    """
    month = F.trunc("event_ts", "month").alias("month")
    last = events.groupBy("user_id", month).agg(F.max(F.struct("event_ts", "id", "balance"))["balance"].alias("balance"))
    before = F.lag("balance").over(Window.partitionBy("user_id").orderBy("month"))
    changes = last.select("month", (F.col("balance") - F.coalesce(before, F.lit(0))).alias("change"), before.isNull().cast("int").alias("is_new"))
    by_month = changes.groupBy("month").agg(
        F.sum("change").alias("change"), F.sum("is_new").alias("new_users"), F.count(F.lit(1)).alias("users_updated"))
    # From here on, one row for each month.
    months = by_month.agg(F.expr("explode(sequence(min(month), max(month), INTERVAL 1 MONTH))").alias("month"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.join(by_month, "month", "left").select(
        "month", F.sum("new_users").over(so_far).alias("users"), F.coalesce("users_updated", F.lit(0)).alias("users_updated"),
        F.sum("change").over(so_far).cast("decimal(18,2)").alias("balance_sum"))


def bonus_liability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bonus money owed to users at each month's end."""
    outbox = read_source(spark, source_dir, "bonus_outbox").where(F.col("event_type") == "user_balance")
    events = parse_payload(outbox, "event_value", BALANCE_EVENT).where("p.user_id IS NOT NULL AND p.balance IS NOT NULL")
    return month_end_balances(events.select("p.user_id", "p.balance", "event_ts", "id"))


# The same reports stated in DuckDB SQL, to compare with.
RANK_OF_BONUS_USERS_SQL = """
WITH e AS (SELECT id, event_ts, CASE WHEN json_valid(event_value) THEN event_value::JSON END AS v
           FROM bonus_outbox WHERE event_type = 'user_rank'),
r AS (SELECT (v->>'user_id')::BIGINT AS user_id, (v->>'rank_id')::BIGINT AS rank_id, event_ts,
             row_number() OVER (PARTITION BY v->>'user_id' ORDER BY event_ts DESC, id DESC) AS n
      FROM e WHERE json_type(v, '$.user_id') IN ('UBIGINT', 'BIGINT') AND json_type(v, '$.rank_id') IN ('UBIGINT', 'BIGINT'))
SELECT u.id AS user_id, u.order_user_id, r.rank_id, k.name AS rank_name, k.bonus_percent, r.event_ts AS ranked_at
FROM bonus_users u LEFT JOIN r ON r.user_id = u.id AND r.n = 1 LEFT JOIN bonus_ranks k ON k.id = r.rank_id AND k.bonus_percent >= 0
"""

ORDER_BONUS_RECONCILIATION_SQL = """
WITH o AS (SELECT object_id AS order_id, arg_max(doc, update_ts)::JSON AS d FROM order_docs GROUP BY 1),
e AS (SELECT CASE WHEN json_valid(event_value) THEN event_value::JSON END AS v FROM bonus_outbox WHERE event_type = 'bonus_transaction'),
l AS (SELECT v->>'order_id' AS order_id, unnest(CASE WHEN json_array_length(v, '$.product_payments') = 0 THEN ['{}'::JSON]
             ELSE (v->'$.product_payments')::JSON[] END) AS x
      FROM e WHERE json_type(v, '$.order_id') = 'VARCHAR' AND json_type(v, '$.product_payments') = 'ARRAY'),
s AS (SELECT order_id, sum(coalesce((x->>'product_cost')::DECIMAL(18,4), 0)) AS c, sum(coalesce((x->>'bonus_payment')::DECIMAL(18,4), 0)) AS b
      FROM l GROUP BY 1),
j AS (SELECT coalesce(o.order_id, s.order_id) AS order_id, o.order_id IS NOT NULL AS known, coalesce(d->>'final_status' = 'CLOSED', false) AS closed,
             coalesce((d->>'cost')::DECIMAL(18,4), 0) AS cost, coalesce((d->>'bonus_payment')::DECIMAL(18,4), 0) AS paid, c, b
      FROM o FULL JOIN s ON s.order_id = o.order_id)
SELECT 'closed_without_event' AS issue, order_id, cost::DECIMAL(14,2) AS order_amount, NULL::DECIMAL(14,2) AS event_amount FROM j WHERE closed AND c IS NULL
UNION ALL SELECT 'event_without_order', order_id, NULL, c::DECIMAL(14,2) FROM j WHERE NOT known
UNION ALL SELECT 'cost_differs', order_id, cost::DECIMAL(14,2), c::DECIMAL(14,2) FROM j WHERE closed AND c <> cost
UNION ALL SELECT 'bonus_payment_differs', order_id, paid::DECIMAL(14,2), b::DECIMAL(14,2) FROM j WHERE closed AND b <> paid
"""

BONUS_LIABILITY_SQL = """
WITH e AS (SELECT id, event_ts, CASE WHEN json_valid(event_value) THEN event_value::JSON END AS v FROM bonus_outbox WHERE event_type = 'user_balance'),
b AS (SELECT (v->>'user_id')::BIGINT AS u, (v->>'balance')::DECIMAL(28, 10) AS b, event_ts, id, date_trunc('month', event_ts)::DATE AS m FROM e
      WHERE json_type(v, '$.user_id') IN ('UBIGINT', 'BIGINT') AND json_type(v, '$.balance') IN ('UBIGINT', 'BIGINT', 'DOUBLE')),
m AS (SELECT unnest(generate_series((SELECT min(m) FROM b), (SELECT max(m) FROM b), INTERVAL 1 MONTH))::DATE AS month),
k AS (SELECT month, u, arg_max(b.b, (event_ts, id)) AS b, bool_or(b.m = month) AS now FROM m JOIN b ON b.m <= month GROUP BY 1, 2)
SELECT month, count(*) AS users, count(*) FILTER (now) AS users_updated, sum(b)::DECIMAL(18, 2) AS balance_sum FROM k GROUP BY 1
"""
