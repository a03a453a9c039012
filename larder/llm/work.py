"""Helpers shared by the corpus operators: saved intermediate tables and Arrow maps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from larder.session import new_work_folder


def saved(df: DataFrame, label: str, options: dict[str, object] | None = None) -> DataFrame:
    """df written to the cluster's shared checkpoint folder, with `options` of the Parquet writer, and read back.

    Losing an executor then costs no recomputation of what came before, and
    Spark plans what follows with the table's real size: it can broadcast a
    small one and split a hot key of a large one.
    """
    spark = df.sparkSession
    folder = new_work_folder(spark, label)
    df.write.options(**(options or {})).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table `name` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def training_fold(doc_id: Column | str) -> Column:
    """Fold 0 to 4 of a document; fold 0 is held out of every training."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5


def with_arrow_columns(
    df: DataFrame, schema: str, compute: Callable[[pa.RecordBatch], list[pa.Array]], reads: list[str]
) -> DataFrame:
    """df with the columns of `schema` computed from its columns `reads`, batch by batch.

    No row moves between tasks. A column of df that has a new column's name is
    replaced. `compute` sees only the columns it reads, by position.
    """
    added = T.StructType.fromDDL(schema)
    names = {f.name.lower() for f in added}
    kept = [f for f in df.schema if f.name.lower() not in names]
    out = T.StructType([*kept, *added])
    positions = [df.columns.index(name) for name in reads]
    stay = [i for i, f in enumerate(df.schema) if f.name.lower() not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            new = compute(pa.RecordBatch.from_arrays([batch.column(i) for i in positions], names=reads))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in stay), *new], names=out.names)

    return df.mapInArrow(run, out)
