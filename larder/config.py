"""Business constants of the delivery warehouse.

Every rule that decides money or membership is a parameter with these values as
its default, so a deployment can change a rate without touching job code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

# First cursor of the order-system collections: versions at or before it are never staged.
FIRST_DOCUMENT_CURSOR = dt.datetime(2022, 1, 1, 0, 0, 0)
# First cursor of the id-keyed bonus-system tables.
FIRST_ID_CURSOR = -1
# Open end of a dimension row's validity interval.
ACTIVE_TO = dt.datetime(2099, 12, 31, 0, 0, 0)
# Years a calendar row may carry (the calendar table's check constraint).
MIN_YEAR, MAX_YEAR = 2022, 2499
# Rows per relational or document batch when a bounded batch is asked for.
DEFAULT_BATCH_LIMIT = 1000
# Items per page of the courier-service feed, and the feed's default look-back.
PAGE_SIZE = 50
DELIVERY_LOOKBACK_DAYS = 7

# Order status that makes an order count in the settlement.
CLOSED_STATUS = "CLOSED"
# Outbox event type that carries product sales.
SALES_EVENT_TYPE = "bonus_transaction"

# Share of order value kept as the processing fee, in both marts.
PROCESSING_FEE_RATE = Decimal("0.25")
# Share of tips (or, in the gross variant, of payouts and tips) the courier keeps.
COURIER_KEEPS_RATE = Decimal("0.95")


@dataclass(frozen=True)
class Tier:
    """A courier rating tier: applies while the monthly mean is below `below`."""

    below: Decimal | None  # None: no upper edge (top tier)
    share: Decimal
    minimum: Decimal


# Courier payout tiers from the written rules: mean rating edge, share of the order, minimum.
COURIER_TIERS: tuple[Tier, ...] = (
    Tier(Decimal("4"), Decimal("0.05"), Decimal("100")),
    Tier(Decimal("4.5"), Decimal("0.07"), Decimal("150")),
    Tier(Decimal("4.9"), Decimal("0.08"), Decimal("175")),
    Tier(None, Decimal("0.10"), Decimal("200")),
)

# Workflow keys of the staging cursors, and their cursor names.
WF_RANKS = "bonus_system_ranks_origin_to_stg_workflow"
WF_BONUS_USERS = "bonus_system_users_origin_to_stg_workflow"
WF_OUTBOX = "bonus_system_outbox_origin_to_stg_workflow"
WF_RESTAURANTS = "ordersystem_restaurants_origin_to_stg_workflow"
WF_USERS = "ordersystem_users_origin_to_stg_workflow"
WF_ORDERS = "ordersystem_orders_origin_to_stg_workflow"
WF_DELIVERIES = "api_deliveries_origin_to_stg_workflow"
CURSOR_ID = "last_loaded_id"
CURSOR_TS = "last_loaded_ts"

# Workflow keys of the model builders (cursor on the staging id they read).
WF_DM_RESTAURANTS = "dds_dm_restaurants_workflow"
WF_DM_PRODUCTS = "dds_dm_products_workflow"
WF_DM_TIMESTAMPS = "dds_dm_timestamps_workflow"
WF_DM_USERS = "dds_dm_users_workflow"
WF_DM_ORDERS = "dds_dm_orders_workflow"
WF_ORDER_STATUS = "dds_order_status_workflow"
WF_DM_COURIERS = "dds_dm_couriers_workflow"
WF_FCT_SALES = "dds_fct_product_sales_workflow"
WF_DM_DELIVERIES = "dds_dm_deliveries_workflow"
