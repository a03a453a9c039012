"""Which fields raw payloads have, of which JSON types, and since when: a watch for schema drift."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.tables import read_source

NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}
INVALID = {("$", "invalid")}


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def fields_of(text: str | None) -> set[tuple[str, str]]:
    """Every path in a JSON text with its type: `$` is the text itself, `.key` a member, `[]` any element."""
    try:
        todo = [("$", json.loads(text, parse_constant=_refuse))]
    except (ValueError, TypeError, RecursionError):
        return INVALID
    found = set()
    while todo:
        path, value = todo.pop()
        found.add((path, NAMES[type(value)]))
        if isinstance(value, dict):
            todo += [(f"{path}.{key}", member) for key, member in value.items()]
        elif isinstance(value, list):
            todo += [(f"{path}[]", element) for element in value]
    return found


def payload_summary(payloads: DataFrame) -> DataFrame:
    """One row per source, path and JSON type of `payloads` (source, seen_at, text): how many have it, first and last.

    Each task sums up a batch before it passes anything on, so what is shuffled
    depends on the number of different fields, not of payloads.
    """
    columns = ["source", "path", "json_type", "payloads", "first_seen", "last_seen"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, str, str], list] = {}
            for source, at, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                for field in fields_of(text):
                    entry = seen.setdefault((source, *field), [0, at, at])
                    entry[0] += 1
                    entry[1], entry[2] = min(entry[1], at), max(entry[2], at)
            rows = [(*key, *entry) for key, entry in seen.items()]
            types = [pa.string()] * 3 + [pa.int64()] + [batch.schema.field(1).type] * 2
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], columns)

    parts = payloads.select("source", "seen_at", "text").mapInArrow(
        run, "source string, path string, json_type string, payloads long, first_seen timestamp_ntz, last_seen timestamp_ntz")
    return parts.groupBy("source", "path", "json_type").agg(
        F.sum("payloads").alias("payloads"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def payload_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fields of all landed documents and of each type of outbox event."""
    outbox = read_source(spark, source_dir, "bonus_outbox")
    payloads = outbox.select(F.concat(F.lit("bonus_outbox."), "event_type").alias("source"), F.col("event_ts").alias("seen_at"),
                             F.col("event_value").alias("text"))
    for name in ("restaurant_docs", "user_docs", "order_docs"):
        docs = read_source(spark, source_dir, name)
        payloads = payloads.unionByName(docs.select(F.lit(name).alias("source"), F.col("update_ts").alias("seen_at"), F.col("doc").alias("text")))
    return payload_summary(payloads)
