"""Continuous loads with Structured Streaming.

Each stream reads one table's Parquet files or part-file folders in a landing
folder, picked by a glob, and hands every micro-batch to `foreachBatch`, which runs the same
idempotent staging, model and mart jobs as the scheduled batch loads. The
stream's checkpoint records which files were consumed, so a restart neither
skips nor repeats a file; if a micro-batch is replayed after a crash, its
merges (insert-if-absent, upsert, measure-only mart merge) absorb the repeat.

There is no watermark: marts recompute every touched group in full, so a late
fact is never dropped and no group is finalised early.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import schemas as S
from larder.operators.merge import merge_insert_if_absent
from larder.plans import marts as MT
from larder.plans import model as M
from larder.plans import staging as stg
from larder.plans.pipeline import DIMENSION_WAVES, fresh_warehouse, run_wave, staging_jobs
from larder.sources.page_stream import page_stream
from larder.sources.tables import SOURCE_SCHEMAS, Sources
from larder.store import Warehouse


# Landed data in one micro-batch. Every batch costs dozens of jobs and rewrites what it touches, so
# many small files that wait are taken together.
BATCH_BYTES = 256 << 20


def landed_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream over `table` landed in `folder`: files `<table>*.parquet`, or folders of that name with part files.

    A micro-batch takes up to `files_per_batch` files or, if that is not given, about `BATCH_BYTES` of them.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def run_to_end(stream: DataFrame, handle: Callable[[Warehouse, DataFrame], None], wh: Warehouse,
               name: str, checkpoint: str | None = None) -> None:
    """Process everything landed so far, batch by batch, then stop (availableNow trigger)."""

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            handle(wh, batch)
        finally:
            batch.unpersist()

    query = (stream.writeStream.foreachBatch(each)
             .option("checkpointLocation", checkpoint or f"{wh.root}/_streams/{name}")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stage_outbox_batch(wh: Warehouse, batch: DataFrame) -> None:
    stg.stage_outbox(wh, batch, cursor_filter=False)


def stage_order_docs_batch(wh: Warehouse, batch: DataFrame) -> None:
    stg.stage_newer_orders(wh, batch)


def stage_deliveries_batch(wh: Warehouse, batch: DataFrame) -> None:
    stg.stage_deliveries(wh, batch, track_landing=False)


def sales_batch(wh: Warehouse, batch: DataFrame) -> None:
    stg.stage_outbox(wh, batch, cursor_filter=False)
    M.build_product_sales(wh, also=batch)


def settlement_batch(wh: Warehouse, batch: DataFrame) -> None:
    sales_batch(wh, batch)
    MT.refresh_settlement(wh)


def ledger_batch(wh: Warehouse, batch: DataFrame) -> None:
    """Settle a batch of fetches; a delivery fetched again with new values replaces its loaded row.

    So the ledger does not depend on how fetches fall into batches, nor on their order.
    """
    M.note_corrected_deliveries(wh, batch)
    stg.stage_deliveries(wh, batch, track_landing=False)
    M.withdraw_corrected_deliveries(wh)
    M.build_deliveries(wh)
    MT.refresh_ledger(wh, withdrawn=M.corrected_deliveries(wh))
    M.forget_corrected_deliveries(wh)


PAGE_LOG = "delivery_page_log"


def delivery_pages_batch(wh: Warehouse, pages: DataFrame) -> None:
    """Stage a batch of feed pages and log each of them once, also if the batch is repeated."""
    pages = pages.withColumn("fetched_at", F.col("reading").cast("timestamp_ntz"))
    log = pages.groupBy("fetched_at", "page").agg(
        F.count(F.lit(1)).cast("int").alias("items"), F.min("delivery_id").alias("first_delivery_id"),
        F.max("delivery_id").alias("last_delivery_id"))
    stg.stage_deliveries(wh, pages.select(*S.DELIVERY_FEED.names), track_landing=False)
    wh.append(PAGE_LOG, merge_insert_if_absent(wh.table(PAGE_LOG, S.PAGE_LOG), log, ["fetched_at", "page"]), skip_empty=True)


def follow_delivery_pages(wh: Warehouse, feed) -> DataFrame:
    """Stage and log all pages that the feed has and that no earlier call has read; returns the whole log."""
    run_to_end(page_stream(wh.spark, feed, S.DELIVERY_ITEMS), delivery_pages_batch, wh, "delivery-pages")
    return wh.table(PAGE_LOG, S.PAGE_LOG)


def stream_into(wh: Warehouse, folder: str, table: str, handle, name: str, restarts: int = 1,
                files_per_batch: int | None = None) -> Warehouse:
    """Run the stream to the end, then restart it `restarts` times from its checkpoint."""
    for _ in range(1 + restarts):
        run_to_end(landed_stream(wh.spark, folder, table, files_per_batch), handle, wh, name)
    return wh


def dimensions_loaded(spark: SparkSession, source_dir: str, without: str) -> Warehouse:
    """A warehouse with everything loaded except the stream's own source (`outbox` or `deliveries`)."""
    src = Sources.from_folder(spark, source_dir)
    wh = fresh_warehouse(spark, f"stream-{without}")
    own_source = stg.STG_EVENTS if without == "outbox" else stg.STG_DELIVERIES
    run_wave([job for table, job in staging_jobs(wh, src).items() if table != own_source])
    for wave in DIMENSION_WAVES:
        run_wave([lambda b=b: b(wh) for b in wave])
    return wh


def facts_with_source_keys(wh: Warehouse) -> DataFrame:
    """Sales facts keyed by (event id, position) with the source ids of product and order."""
    facts = M.table(wh, M.FCT_PRODUCT_SALES)
    products = M.side(wh, M.DM_PRODUCTS).select(F.col("id").alias("product_id"), F.col("product_id").alias("product_key"))
    orders = M.side(wh, M.DM_ORDERS).select(F.col("id").alias("order_id"), F.col("order_key"))
    return facts.join(products, "product_id").join(orders, "order_id").select(
        "event_id", "position", "product_key", "order_key", "count", "price", "total_sum", "bonus_payment",
        "bonus_grant")


# ---------------------------------------------------------------- registered jobs
def stream_stage_outbox(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the outbox as a checkpointed stream, run to the end and restarted once."""
    wh = stream_into(fresh_warehouse(spark, "s-outbox"), source_dir, "bonus_outbox", stage_outbox_batch, "outbox")
    return wh.table(stg.STG_EVENTS, S.OUTBOX)


def stream_stage_order_docs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage order document versions as a checkpointed stream, upserting by document id."""
    wh = stream_into(fresh_warehouse(spark, "s-orders"), source_dir, "order_docs", stage_order_docs_batch, "orders")
    return wh.table(stg.STG_ORDERS, S.ENVELOPE)


def stream_stage_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the delivery feed as a checkpointed stream, upserting by delivery_id."""
    wh = stream_into(fresh_warehouse(spark, "s-deliv"), source_dir, "delivery_feed", stage_deliveries_batch,
                     "deliveries")
    return wh.table(stg.STG_DELIVERIES, S.ENVELOPE)


def stream_facts_from_outbox(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales facts from the outbox stream, with pending events retried every batch."""
    wh = stream_into(dimensions_loaded(spark, source_dir, "outbox"), source_dir, "bonus_outbox", sales_batch,
                     "facts")
    return facts_with_source_keys(wh)


def stream_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    """The settlement mart kept current from the outbox stream, touched days recomputed per batch."""
    wh = stream_into(dimensions_loaded(spark, source_dir, "outbox"), source_dir, "bonus_outbox", settlement_batch,
                     "settlement")
    return wh.table(MT.SETTLEMENT, S.SETTLEMENT).drop("id")


def stream_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The courier ledger kept current from the delivery stream, touched months repriced per batch."""
    wh = stream_into(dimensions_loaded(spark, source_dir, "deliveries"), source_dir, "delivery_feed", ledger_batch,
                     "ledger")
    return wh.table(MT.LEDGER, S.LEDGER).drop("id")
