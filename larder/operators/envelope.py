"""Raw envelopes: the staging form of every document (id text, canonical JSON, time)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.json_text import canonical_json


def stage_envelope(df: DataFrame, id_col: str | Column, doc_col: str | Column, ts_col: str | Column) -> DataFrame:
    """(object_id, object_value, update_ts) of each row; repeated rows stay repeated.

    `ts_col` is a document field or one load time shared by the batch.
    """
    def c(x):
        return F.col(x) if isinstance(x, str) else x

    return df.select(
        c(id_col).cast("string").alias("object_id"),
        canonical_json(c(doc_col)).alias("object_value"),
        c(ts_col).cast("timestamp_ntz").alias("update_ts"),
    )
