"""The warehouse's raw inputs, read from a folder of landed Parquet tables."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import schemas as S
from larder.functions.times import ntz

SOURCE_SCHEMAS = {
    "restaurant_docs": S.DOCUMENTS,
    "user_docs": S.DOCUMENTS,
    "order_docs": S.DOCUMENTS,
    "bonus_outbox": S.OUTBOX,
    "bonus_ranks": S.RANKS,
    "bonus_users": S.BONUS_USERS,
    "courier_feed": S.FEED_ITEMS,
    "restaurant_feed": S.FEED_ITEMS,
    "delivery_feed": S.DELIVERY_FEED,
}


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table `<folder>/<name>.parquet`, with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Sources:
    """The nine inputs of the warehouse as DataFrames."""

    restaurant_docs: DataFrame
    user_docs: DataFrame
    order_docs: DataFrame
    bonus_outbox: DataFrame
    bonus_ranks: DataFrame
    bonus_users: DataFrame
    courier_feed: DataFrame
    restaurant_feed: DataFrame
    delivery_feed: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Sources:
        return cls(**{name: read_source(spark, folder, name) for name in SOURCE_SCHEMAS})

    def seen_before(self, cut: dt.datetime) -> Sources:
        """What a run at time `cut` had seen: earlier document versions and feed fetches,
        and outbox rows up to the largest id whose event time is before `cut`.

        Ranks and bonus users carry no time and are seen whole.
        """
        c = ntz(cut)
        last_id = self.bonus_outbox.where(F.col("event_ts") < c).agg(F.max("id")).first()[0]
        outbox = self.bonus_outbox.where(F.col("id") <= F.lit(last_id if last_id is not None else -1))
        return replace(
            self,
            restaurant_docs=self.restaurant_docs.where(F.col("update_ts") < c),
            user_docs=self.user_docs.where(F.col("update_ts") < c),
            order_docs=self.order_docs.where(F.col("update_ts") < c),
            bonus_outbox=outbox,
            courier_feed=self.courier_feed.where(F.col("fetched_at") < c),
            restaurant_feed=self.restaurant_feed.where(F.col("fetched_at") < c),
            delivery_feed=self.delivery_feed.where(F.col("fetched_at") < c),
        )
