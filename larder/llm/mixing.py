"""Mixing sources to target weights by Poisson replication, in DataFrame functions only.

A source's target weight and its size give the mean number of copies of each of
its documents. How many a document really gets is its own draw from a Poisson
distribution with that mean: a hash of the document serves as the random
number, and the distribution's cumulative probabilities turn it into a count.
Each document is decided alone, so nothing has to be coordinated between tasks,
a rerun gives the same mixture, and large sources are thinned out while small
ones repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from larder.llm.work import read_table, saved

# A weight grows with this power of a source's size: 1 keeps the natural mixture, 0 makes all equal.
FLATTEN = 0.5


def source_rates(documents: DataFrame, weights: DataFrame | None = None, flatten: float = FLATTEN) -> DataFrame:
    """source and rate, the mean copies of its documents that bring it to its target weight.

    weights has columns source and weight (any positive scale); a source that it
    does not list, or lists without a positive weight, gets rate 0. Without
    weights, a source weighs the `flatten` power of its number of documents. The
    mixture has as many documents as the corpus, on average. Documents without a
    source form a source of their own.
    """
    sizes = documents.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("n", F.lit(flatten)))
    else:
        given = weights.groupBy(F.col("source").alias("of")).agg(F.sum("weight").cast("double").alias("weight"))
        weighed = sizes.join(given, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "n", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight")
        )
    totals = weighed.agg(F.sum("n").alias("all_n"), F.sum("weight").alias("all_weight"))
    # totals is a single row.
    return weighed.join(F.broadcast(totals)).select(
        "source", F.coalesce(F.try_divide(F.col("weight") * F.col("all_n"), F.col("all_weight") * F.col("n")), F.lit(0.0)).alias("rate")
    )


# Largest mean of one draw; its table of probabilities has about three times as many entries.
LARGEST_RATE = 64


def _steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities P(X <= k) for k = 0, 1, ... far into the tail.

    Probabilities are taken from logarithms, so that large rates do not underflow.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(
        (-rate).alias("log_p"), F.exp(-rate).alias("total"), F.array(F.exp(-rate)).alias("steps")
    )
    return F.aggregate(
        F.sequence(F.lit(1), last),
        start,
        lambda a, k: F.struct(
            (a["log_p"] + F.log(rate) - F.log(k)).alias("log_p"),
            (a["total"] + F.exp(a["log_p"] + F.log(rate) - F.log(k))).alias("total"),
            F.concat(a["steps"], F.array(a["total"] + F.exp(a["log_p"] + F.log(rate) - F.log(k)))).alias("steps"),
        ),
        lambda a: a["steps"],
    )


def mix_sources(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """documents repeated to their sources' rates and shuffled over the whole output.

    rates has a row for each source, as source_rates returns them. Adds `copy`,
    which numbers the copies of a document from 0, and replaces a column of that
    name. Rows that agree in doc_id and text are drawn alike. A source that
    rates does not list is left out.
    """
    columns = [c for c in documents.columns if c.lower() != "copy"]
    # A large rate is the sum of several smaller ones, each drawn for itself.
    draws = F.ceil(F.col("rate") / LARGEST_RATE).cast("int")
    steps = saved(
        rates.where("rate > 0").select(F.col("source").alias("_source"), draws.alias("_draws"), _steps(F.col("rate") / draws).alias("_steps")), "rates"
    )

    def drawn(turn: Column) -> Column:
        """Copies of one draw. 53 bits of a hash are a number from 0 up to, but never, 1."""
        bits = F.when(turn == 0, F.col("_hash")).otherwise(F.xxhash64("_hash", turn))
        return F.size(F.filter("_steps", lambda p: p <= F.shiftrightunsigned(bits, 11) / F.lit(float(1 << 53))))

    counted = documents.select(*columns, F.xxhash64("doc_id", "text", F.lit(seed)).alias("_hash")).join(
        steps, F.col("source").eqNullSafe(F.col("_source"))
    ).withColumn("_copies", F.aggregate(F.sequence(F.lit(0), F.col("_draws") - 1), F.lit(0), lambda n, turn: n + drawn(turn)))
    copies = counted.where("_copies > 0").select(
        *columns, F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("copy")
    )
    place = F.xxhash64("doc_id", "copy", F.lit(seed + 1))
    return copies.repartition(place).sortWithinPartitions(place, "doc_id")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus remixed so that a source counts by the square root of its size."""
    documents = read_table(spark, folder, "documents")
    return mix_sources(documents, source_rates(documents))


def remix(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """documents remixed so that a source counts by the square root of its size."""
    return mix_sources(documents, source_rates(documents))
