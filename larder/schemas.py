"""Explicit schemas: source tables, JSON payloads and warehouse tables.

Nothing is inferred. Payload schemas list only the fields a builder reads, so
`from_json` skips the rest of each document; every listed field is required
unless a builder says otherwise.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)
# Payload numbers are parsed wide, then stored as money; the store rounds halves away from zero.
WIDE = T.DecimalType(38, 10)


def _fields(*pairs: tuple[str, T.DataType]) -> list[T.StructField]:
    return [T.StructField(n, t, True) for n, t in pairs]


def struct(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType(_fields(*pairs))


# ---- source tables (as landed) ----
DOCUMENTS = struct(("object_id", T.StringType()), ("update_ts", T.TimestampNTZType()), ("doc", T.StringType()))
OUTBOX = struct(
    ("id", T.LongType()), ("event_ts", T.TimestampNTZType()),
    ("event_type", T.StringType()), ("event_value", T.StringType()),
)
RANKS = struct(
    ("id", T.LongType()), ("name", T.StringType()),
    ("bonus_percent", T.DecimalType(19, 5)), ("min_payment_threshold", T.DecimalType(19, 5)),
)
BONUS_USERS = struct(("id", T.LongType()), ("order_user_id", T.StringType()))
FEED_ITEMS = struct(("_id", T.StringType()), ("name", T.StringType()), ("fetched_at", T.TimestampNTZType()))
DELIVERY_FIELDS = (
    ("order_id", T.StringType()), ("order_ts", T.StringType()), ("delivery_id", T.StringType()),
    ("courier_id", T.StringType()), ("address", T.StringType()), ("delivery_ts", T.StringType()),
    ("rate", T.IntegerType()), ("sum", MONEY), ("tip_sum", MONEY),
)
DELIVERY_ITEMS = struct(*DELIVERY_FIELDS)
DELIVERY_FEED = struct(*DELIVERY_FIELDS, ("fetched_at", T.TimestampNTZType()))

# ---- staging ----
ENVELOPE = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("object_id", T.StringType(), False),
    T.StructField("object_value", T.StringType(), True),
    T.StructField("update_ts", T.TimestampNTZType(), True),
])

# Staged documents also keep the commit that wrote them, so a job finds those that changed since its last run.
STAGED_DOCUMENTS = T.StructType([*ENVELOPE.fields, T.StructField("staged_in", T.LongType(), True)])
# Staged deliveries also keep the time of the fetch they came from, so an older fetch never replaces a newer one.
STAGED_DELIVERIES = T.StructType([*ENVELOPE.fields, T.StructField("fetched_at", T.TimestampNTZType(), True)])

# ---- JSON payloads (fields read by the model builders) ----
USER_PAYLOAD = struct(("_id", T.StringType()), ("name", T.StringType()), ("login", T.StringType()))
MENU_ITEM = struct(("_id", T.StringType()), ("name", T.StringType()), ("price", WIDE))
RESTAURANT_PAYLOAD = struct(
    ("_id", T.StringType()), ("name", T.StringType()), ("update_ts", T.StringType()),
    ("menu", T.ArrayType(MENU_ITEM)),
)
ORDER_PAYLOAD = struct(
    ("_id", T.StringType()), ("date", T.StringType()), ("final_status", T.StringType()),
    ("restaurant", struct(("id", T.StringType()))), ("user", struct(("id", T.StringType()))),
)
ORDER_DATE_PAYLOAD = struct(("date", T.StringType()))
COURIER_PAYLOAD = struct(("_id", T.StringType()), ("name", T.StringType()))
PRODUCT_PAYMENT = struct(
    ("product_id", T.StringType()), ("product_name", T.StringType()), ("price", WIDE),
    ("quantity", T.LongType()), ("product_cost", WIDE), ("bonus_payment", WIDE), ("bonus_grant", WIDE),
)
PRODUCT_PAYMENT_FIELDS = tuple(f.name for f in PRODUCT_PAYMENT.fields)
SALES_EVENT = struct(
    ("user_id", T.LongType()), ("order_id", T.StringType()), ("order_date", T.StringType()),
    ("product_payments", T.ArrayType(PRODUCT_PAYMENT)),
)
DELIVERY_PAYLOAD = struct(
    ("delivery_id", T.StringType()), ("order_id", T.StringType()), ("courier_id", T.StringType()),
    ("delivery_ts", T.StringType()), ("address", T.StringType()),
    ("rate", WIDE), ("sum", WIDE), ("tip_sum", WIDE),
)
# All fields of a staged delivery.
DELIVERY_FIELDS_PAYLOAD = struct(
    ("order_id", T.StringType()), ("courier_id", T.StringType()), ("order_ts", T.StringType()),
    ("address", T.StringType()), ("rate", WIDE), ("sum", WIDE), ("tip_sum", WIDE),
)

# ---- model (snowflake) ----
DM_USERS = struct(("id", T.LongType()), ("user_id", T.StringType()), ("user_name", T.StringType()),
                  ("user_login", T.StringType()))
DM_RESTAURANTS = struct(
    ("id", T.LongType()), ("restaurant_id", T.StringType()), ("restaurant_name", T.StringType()),
    ("active_from", T.TimestampNTZType()), ("active_to", T.TimestampNTZType()),
)
DM_PRODUCTS = struct(
    ("id", T.LongType()), ("restaurant_id", T.LongType()), ("product_id", T.StringType()),
    ("product_name", T.StringType()), ("product_price", MONEY),
    ("active_from", T.TimestampNTZType()), ("active_to", T.TimestampNTZType()),
)
DM_TIMESTAMPS = struct(
    ("id", T.LongType()), ("ts", T.TimestampNTZType()), ("year", T.IntegerType()), ("month", T.IntegerType()),
    ("day", T.IntegerType()), ("time", T.StringType()), ("date", T.DateType()),
)
DM_ORDERS = struct(
    ("id", T.LongType()), ("user_id", T.LongType()), ("restaurant_id", T.LongType()),
    ("timestamp_id", T.LongType()), ("order_key", T.StringType()), ("order_status", T.StringType()),
)
DM_COURIERS = struct(
    ("id", T.LongType()), ("courier_id", T.StringType()), ("courier_name", T.StringType()),
    ("active_from", T.TimestampNTZType()), ("active_to", T.TimestampNTZType()),
)
# The fact keeps its identity (outbox event id, line position) beside the surrogate id.
FCT_PRODUCT_SALES = struct(
    ("id", T.LongType()), ("product_id", T.LongType()), ("order_id", T.LongType()), ("count", T.IntegerType()),
    ("price", MONEY), ("total_sum", MONEY), ("bonus_payment", MONEY), ("bonus_grant", MONEY),
    ("event_id", T.LongType()), ("position", T.IntegerType()),
)
FCT_SALES_COLUMNS = ("id", "product_id", "order_id", "count", "price", "total_sum", "bonus_payment", "bonus_grant")
DM_DELIVERIES = struct(
    ("id", T.LongType()), ("delivery_key", T.StringType()), ("courier_id", T.LongType()),
    ("delivery_ts", T.TimestampNTZType()), ("order_id", T.LongType()), ("address", T.StringType()),
    ("rate", MONEY), ("sum", MONEY), ("tip_sum", MONEY),
)
# A waiting record also keeps since when it waits for that parent, the number of runs that left it waiting, and the last.
PENDING = struct(
    ("target", T.StringType()), ("record_id", T.StringType()), ("missing", T.StringType()),
    ("waiting_since", T.TimestampNTZType()), ("runs", T.IntegerType()), ("last_run", T.TimestampNTZType()),
)
QUARANTINE = struct(("target", T.StringType()), ("record_id", T.StringType()), ("reason", T.StringType()))

# ---- marts ----
SETTLEMENT_MEASURES = (
    "orders_count", "orders_total_sum", "orders_bonus_payment_sum", "orders_bonus_granted_sum",
    "order_processing_fee", "restaurant_reward_sum",
)
SETTLEMENT = struct(
    ("id", T.LongType()), ("restaurant_id", T.StringType()), ("restaurant_name", T.StringType()),
    ("settlement_date", T.DateType()), ("orders_count", T.LongType()), ("orders_total_sum", MONEY),
    ("orders_bonus_payment_sum", MONEY), ("orders_bonus_granted_sum", MONEY),
    ("order_processing_fee", MONEY), ("restaurant_reward_sum", MONEY),
)
SETTLEMENT_KEY = ("restaurant_id", "settlement_date")
LEDGER_MEASURES = (
    "orders_count", "orders_total_sum", "rate_avg", "order_processing_fee",
    "courier_order_sum", "courier_tips_sum", "courier_reward_sum",
)
LEDGER = struct(
    ("id", T.LongType()), ("courier_id", T.StringType()), ("courier_name", T.StringType()),
    ("settlement_year", T.IntegerType()), ("settlement_month", T.IntegerType()),
    ("orders_count", T.LongType()), ("orders_total_sum", MONEY), ("rate_avg", MONEY),
    ("order_processing_fee", MONEY), ("courier_order_sum", MONEY), ("courier_tips_sum", MONEY),
    ("courier_reward_sum", MONEY),
)
LEDGER_KEY = ("courier_id", "settlement_year", "settlement_month")
PAYMENTS = struct(
    ("payout_date", T.DateType()), ("courier_id", T.StringType()), ("settlement_year", T.IntegerType()),
    ("settlement_month", T.IntegerType()), ("earned_sum", MONEY), ("paid_before", MONEY), ("payment_sum", MONEY),
)
MART_REJECTS = struct(("mart", T.StringType()), ("record_id", T.StringType()), ("reason", T.StringType()))

# ---- state ----
PAGE_LOG = struct(
    ("fetched_at", T.TimestampNTZType()), ("page", T.IntegerType()), ("items", T.IntegerType()),
    ("first_delivery_id", T.StringType()), ("last_delivery_id", T.StringType()),
)
CURSORS = struct(("workflow_key", T.StringType()), ("cursor_name", T.StringType()), ("cursor_value", T.StringType()))
