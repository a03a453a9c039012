"""A paged REST feed as a parallel Spark source.

The feed serves items sorted by a field, `page_size` at a time, by offset. The
source splits the pages round-robin over `readers` partitions: reader i asks
for pages i, i+n, i+2n, ... and stops at its first empty page (with offset
paging every later page is empty too), so each item is read exactly once
whatever the number of readers. A failed page raises inside the task; the
read fails as a whole (after Spark's task retries) and yields no rows.

The page fetcher is injected: any picklable callable
`fetch(offset, limit, sort_field, params) -> list[dict]`. `http_fetcher`
builds one for a real endpoint.
"""

from __future__ import annotations

import json
import sys
import urllib.parse
import urllib.request
from decimal import Decimal

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Readers are sent to the executors with the job, which need no installed copy of this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def http_fetcher(base_url: str, headers: dict[str, str] | None = None, timeout: float = 30.0):
    """Fetcher for an endpoint taking sort_field, sort_direction, limit, offset and extra params."""

    def fetch(offset: int, limit: int, sort_field: str, params: dict[str, str]) -> list[dict]:
        query = {"sort_field": sort_field, "sort_direction": "asc", "limit": limit, "offset": offset, **params}
        request = urllib.request.Request(f"{base_url}?{urllib.parse.urlencode(query)}", headers=headers or {})
        with urllib.request.urlopen(request, timeout=timeout) as response:
            if response.status != 200:
                raise RuntimeError(f"feed page at offset {offset} failed with HTTP {response.status}")
            return json.loads(response.read().decode("utf-8"))

    return fetch


def convert(value, data_type: T.DataType):
    if value is None:
        return None
    if isinstance(data_type, T.DecimalType):
        return Decimal(str(value))
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        return int(value)
    if isinstance(data_type, T.StringType):
        return value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    return value


class _PagedReader(DataSourceReader):
    def __init__(self, fetch, schema: T.StructType, readers: int, page_size: int, sort_field: str,
                 params: dict[str, str]):
        self.fetch, self.schema = fetch, schema
        self.readers, self.page_size, self.sort_field, self.params = readers, page_size, sort_field, params

    def partitions(self):
        return [InputPartition(i) for i in range(self.readers)]

    def read(self, partition):
        fields = [(f.name, f.dataType) for f in self.schema.fields]
        page = partition.value
        while True:
            items = self.fetch(page * self.page_size, self.page_size, self.sort_field, self.params)
            if not items:
                return
            for item in items:
                yield tuple(convert(item.get(name), dt) for name, dt in fields)
            page += self.readers


def paged_source(fetch, feed_schema: T.StructType, name: str):
    """A DataSource class named `name` that reads the feed behind `fetch`."""

    class PagedFeed(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self):
            return feed_schema

        def reader(self, schema: T.StructType) -> DataSourceReader:
            opts = dict(self.options)
            readers = int(opts.pop("readers", "4"))
            page_size = int(opts.pop("page_size", "50"))
            sort_field = opts.pop("sort_field", "_id")
            opts.pop("path", None)
            return _PagedReader(fetch, feed_schema, readers, page_size, sort_field, opts)

    return PagedFeed


def read_paged_feed(spark: SparkSession, fetch, schema: T.StructType, sort_field: str, readers: int = 4,
                    page_size: int = 50, params: dict[str, str] | None = None,
                    name: str = "larder_paged_feed") -> DataFrame:
    """Read a whole paged feed (optionally filtered by server-side params such as `from`)."""
    spark.dataSource.register(paged_source(fetch, schema, name))
    reader = spark.read.format(name).option("readers", str(readers)).option("page_size", str(page_size))
    reader = reader.option("sort_field", sort_field)
    for key, value in (params or {}).items():
        reader = reader.option(key, value)
    return reader.load()
