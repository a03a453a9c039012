"""Incremental, idempotent loading of a food-delivery warehouse on Spark.

Sources (order documents, a bonus-system outbox, a courier-service feed) are
staged as raw envelopes, shaped into a snowflake model with surrogate keys,
pending and quarantine tables, and summarised into two exact-decimal marts:
daily restaurant settlements and monthly rating-tiered courier payouts.
"""

__all__ = ["config", "schemas"]
