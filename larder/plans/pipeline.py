"""The whole load: staging, model and marts in dependency order, plus restart.

Jobs that do not depend on each other run side by side from driver threads
(Spark schedules concurrent jobs), wave after wave: every staging job; then
the dimensions without parents; then products and orders; then sales and
deliveries; then the two marts. Each job still writes its data before its
cursor, so a stop anywhere leaves a state the rerun absorbs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from larder import config as C
from larder.plans import marts as MT
from larder.plans import model as M
from larder.plans import staging as stg
from larder.session import new_work_folder
from larder.sources.tables import Sources
from larder.store import RunInterrupted, Warehouse


def run_wave(jobs: Sequence[Callable[[], object]], parallel: bool = True) -> None:
    """Run independent jobs, side by side when `parallel`; re-raise the first failure after all end."""
    if not parallel or len(jobs) < 2:
        for job in jobs:
            job()
        return
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(job) for job in jobs]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]


def staging_jobs(wh: Warehouse, src: Sources) -> dict[str, Callable[[], object]]:
    """The staging jobs, each under the table that it fills."""
    return {
        stg.STG_RANKS: lambda: stg.stage_ranks(wh, src.bonus_ranks),
        stg.STG_BONUS_USERS: lambda: stg.stage_bonus_users(wh, src.bonus_users),
        stg.STG_EVENTS: lambda: stg.stage_outbox(wh, src.bonus_outbox),
        stg.STG_RESTAURANTS: lambda: stg.stage_documents(wh, src.restaurant_docs, stg.STG_RESTAURANTS, C.WF_RESTAURANTS),
        stg.STG_USERS: lambda: stg.stage_documents(wh, src.user_docs, stg.STG_USERS, C.WF_USERS),
        stg.STG_ORDERS: lambda: stg.stage_documents(wh, src.order_docs, stg.STG_ORDERS, C.WF_ORDERS),
        stg.STG_COURIERS: lambda: stg.stage_feed_snapshots(wh, src.courier_feed, stg.STG_COURIERS),
        stg.STG_FEED_RESTAURANTS: lambda: stg.stage_feed_snapshots(wh, src.restaurant_feed, stg.STG_FEED_RESTAURANTS),
        stg.STG_DELIVERIES: lambda: stg.stage_deliveries(wh, src.delivery_feed),
    }


def staging_wave(wh: Warehouse, src: Sources) -> list[Callable[[], object]]:
    return list(staging_jobs(wh, src).values())


# Model builders in waves: each wave only needs tables of earlier waves.
DIMENSION_WAVES = (
    (M.build_restaurants, M.build_timestamps, M.build_users, M.build_couriers),
    (M.build_products, M.build_orders),
)
MODEL_WAVES = (*DIMENSION_WAVES, (M.build_product_sales, M.build_deliveries))


def run_model(wh: Warehouse, parallel: bool = True) -> None:
    for wave in MODEL_WAVES:
        run_wave([lambda b=b: b(wh) for b in wave], parallel)


def run_marts(wh: Warehouse, parallel: bool = True) -> None:
    run_wave([lambda: MT.refresh_settlement(wh), lambda: MT.refresh_ledger(wh)], parallel)


def run_warehouse(wh: Warehouse, src: Sources, parallel: bool = True, run_time: dt.datetime | None = None) -> Warehouse:
    """One scheduled run: every staging job, the eight builders, both marts.

    With `run_time`, records held back for a parent note how long they have waited.
    """
    wh.run_time = run_time
    run_wave(staging_wave(wh, src), parallel)
    run_model(wh, parallel)
    run_marts(wh, parallel)
    return wh


def run_until_done(spark: SparkSession, root: str, src: Sources, stops: set[str] | None = None,
                   max_restarts: int = 100) -> Warehouse:
    """Run the load; after each stop, reopen the warehouse from its saved state and rerun.

    `stops` names workflow keys at which the run stops between its data commit
    and its cursor commit (one stop per key), as a crash at the worst moment.
    """
    pending_stops = set(stops or ())
    for _ in range(max_restarts):
        wh = Warehouse(spark, root)
        wh.interrupt_before_cursor = set(pending_stops)
        try:
            return run_warehouse(wh, src)
        except RunInterrupted:
            pending_stops = set(wh.interrupt_before_cursor)
    raise RuntimeError("too many restarts")


def fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """An empty warehouse in a new folder under the session's checkpoint dir."""
    return Warehouse(spark, new_work_folder(spark, label))
