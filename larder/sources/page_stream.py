"""A paged feed followed as a stream: each reading of the service, page by page.

A service that lists its items in pages is read again and again. The stream's
offset is the reading and the number of its pages that are done, and Spark keeps
it in the checkpoint: a restarted stream goes on at the next unread page.

The feed is any picklable object with two methods:

* `readings() -> list[str]`: names of the readings so far, in ascending order;
* `page(reading, number) -> list[dict]`: the items of a page, counted from 0; empty
  after the last one.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from larder.sources import paged

# Readers are sent to the executors with the job, which need no installed copy of these modules.
for module in (sys.modules[__name__], paged):
    cloudpickle.register_pickle_by_value(module)


class PageRange(InputPartition):
    """Every `step`-th page of a reading from `first` on, up to `end` (None: its last page)."""

    def __init__(self, reading: str, first: int, step: int, end: int | None):
        self.reading, self.first, self.step, self.end = reading, first, step, end


def count_pages(feed, reading: str) -> int:
    """Pages that a reading has so far, found with few requests: double, then halve the distance."""
    low, high = 0, 1
    while feed.page(reading, high - 1):
        low, high = high, high * 2
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if feed.page(reading, middle - 1) else (low, middle)
    return low


class PageStreamReader(DataSourceStreamReader):
    def __init__(self, feed, schema: T.StructType, readers: int):
        self.feed, self.readers = feed, readers
        self.fields = [(f.name, f.dataType) for f in schema.fields[2:]]

    def initialOffset(self) -> dict:
        return {"reading": "", "pages": 0}

    def latestOffset(self) -> dict:
        readings = self.feed.readings()
        if not readings:
            return self.initialOffset()
        return {"reading": readings[-1], "pages": count_pages(self.feed, readings[-1])}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        ranges = []
        for reading in self.feed.readings():
            if start["reading"] <= reading <= end["reading"]:
                first = start["pages"] if reading == start["reading"] else 0
                last = end["pages"] if reading == end["reading"] else None
                ranges += [PageRange(reading, first + i, self.readers, last) for i in range(self.readers)
                           if last is None or first + i < last]
        return ranges

    def read(self, partition: PageRange):
        number = partition.first
        while partition.end is None or number < partition.end:
            items = self.feed.page(partition.reading, number)
            if not items:
                return
            for item in items:
                yield (partition.reading, number, *(paged.convert(item.get(name), kind) for name, kind in self.fields))
            number += partition.step


def page_stream(spark: SparkSession, feed, item_schema: T.StructType, readers: int = 4,
                name: str = "larder_page_stream") -> DataFrame:
    """Stream of a feed's items, each with its reading and the number of its page."""
    schema = T.StructType([T.StructField("reading", T.StringType()), T.StructField("page", T.IntegerType()), *item_schema.fields])

    class PageStream(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self):
            return schema

        def streamReader(self, schema: T.StructType) -> DataSourceStreamReader:
            return PageStreamReader(feed, schema, readers)

    spark.dataSource.register(PageStream)
    return spark.readStream.format(name).load()
