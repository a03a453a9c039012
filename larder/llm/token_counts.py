"""Token counts with a digest cache.

A count depends on the text and the tokenizer alone. So counts are stored under
the digests of both: a corpus is joined with the stored counts, each distinct
text that is missing is encoded once, and its count is appended for the next run.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.llm.work import read_table, saved, with_arrow_columns
from larder.session import new_work_folder

TOKENIZER_FILE = "piece_bpe_32k.model"
MAX_TOKENS = 4096
CACHE_SCHEMA = "text_digest binary, tokenizer_digest string, n_tokens long"
# Texts handed to the tokenizer at once.
_BATCH = 256


def load_tokenizer(name: str, content: bytes):
    """A function from a list of texts to their numbers of tokens.

    `.model` files are read by sentencepiece, `.json` files by tokenizers. No
    begin, end or other special tokens are added, and nothing is cut or padded.
    """
    if name.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def count_tokens(documents: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """documents with n_tokens, the number of tokens of the whole text.

    tokenizer is a file on the driver; Spark sends it to the executors. cache is a
    folder of stored counts that may not exist yet; counts found missing are
    appended to it. Text is taken as it is, since tokenizers tell blanks, case and
    forms of letters apart; only null counts as empty. A text stored twice, after
    two runs at the same time, has the same count twice and does no harm. Every
    row is kept, repeated ones too, and a column n_tokens is replaced.
    """
    spark = documents.sparkSession
    with open(tokenizer, "rb") as file:
        content = file.read()
    # A tokenizer's version is named by its file's content.
    version = hashlib.sha256(content).hexdigest()
    shared = spark.sparkContext.broadcast(content)
    texts = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(texts, 256))

    def encode(batch: pa.RecordBatch, loaded={}) -> list[pa.Array]:
        if not loaded:
            loaded["count"] = load_tokenizer(tokenizer, shared.value)
        column, counts = batch.column(0), []
        for at in range(0, len(column), _BATCH):
            counts += loaded["count"](column.slice(at, _BATCH).to_pylist())
        return [pa.array(counts, pa.int64())]

    known = _stored(spark, cache).where(F.col("tokenizer_digest") == version).select("text_digest")
    # Copies meet before the join, so that a text of a million copies is one row there.
    distinct = documents.select(digest.alias("text_digest"), texts.alias("text")).groupBy("text_digest").agg(F.first("text").alias("text"))
    misses = distinct.join(known, "text_digest", "left_anti")
    with_arrow_columns(misses, "n_tokens long", encode, ["text"]).select(
        "text_digest", F.lit(version).alias("tokenizer_digest"), "n_tokens"
    ).write.mode("append").parquet(cache)

    counts = saved(
        _stored(spark, cache).where(F.col("tokenizer_digest") == version)
        .groupBy(F.col("text_digest").alias("_digest")).agg(F.max("n_tokens").alias("n_tokens")),
        "token-counts",
    )
    columns = [c for c in documents.columns if c.lower() != "n_tokens"]
    return documents.select(*columns, digest.alias("_of")).join(counts, F.col("_of") == F.col("_digest"), "left").select(*columns, "n_tokens")


def _stored(spark: SparkSession, cache: str) -> DataFrame:
    path = spark._jvm.org.apache.hadoop.fs.Path(cache)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).parquet(cache)


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None, cache: str | None = None) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds the context length.

    tokenizer defaults to the 32k piece model in the folder that TOKENIZER_DIR
    names. Without a cache folder, a new one is started for this run.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    sized = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return count_tokens(sized, tokenizer, cache or new_work_folder(spark, "token-cache")).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit")
    )
