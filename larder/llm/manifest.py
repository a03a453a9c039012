"""Merkle manifest of a dataset: one digest for all documents, and a proof for each of them.

Every source is a tree: its documents' digests, by ascending doc_id, are hashed
in runs of three until one is left. The sources' digests are joined by one more
tree, whose top is the root. A document's proof is the digests beside its path,
so anyone who holds the root can check one document without the others.

A document's place in its source is a rank in a bitmap of ids. Bitmaps are kept
as 64-bit words, of which empty ones do not exist, under a directory of running
counts, so no task ever sorts the documents of a source.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from larder.llm.work import saved
from larder.operators.keys import append_surrogate_keys

HASHED = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 3
# Levels folded at once, and the nodes of one row that they join.
LEVELS = 6
SLOTS = RUN**LEVELS
# Each step of the directory of counts sums up 2**12 entries of the one below.
DIRECTORY_BITS = 12


def field(value: Column | str) -> Column:
    """A value as it enters a leaf: its UTF-8 length, a colon and itself; null is `-`."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(values: Sequence[Column | str] = HASHED) -> Column:
    """Digest of a document's columns."""
    return F.sha2(F.concat(*(field(v) for v in values)), 256)


# ---------------------------------------------------------------- places
def _bitmaps(rows: DataFrame) -> DataFrame:
    """One row for each 64 neighbouring ids of a tree that has any of them: their bits, and the rows counted."""
    number = F.coalesce("doc_id", F.lit(0))
    return rows.groupBy("tree", "version", F.shiftright(number, 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(coalesce(doc_id, 0) & 63 AS int))")).alias("bits"), F.count("*").alias("n"))


def _with_counts_before(counts: DataFrame, low: int, high: int) -> DataFrame:
    """counts with `before`, the rows of smaller words in the same tree, and `size`, all rows of the tree.

    Summing up 4,096 words at a time leaves few rows at the top, however the ids lie.
    """
    if high - low < 1 << DIRECTORY_BITS:
        tree = Window.partitionBy("tree")
        earlier = tree.orderBy("version", "word").rowsBetween(Window.unboundedPreceding, -1)
        return counts.withColumns({"before": F.coalesce(F.sum("n").over(earlier), F.lit(0)), "size": F.sum("n").over(tree)})
    above = F.shiftright("word", DIRECTORY_BITS)
    sums = counts.groupBy("tree", "version", above.alias("word")).agg(F.sum("n").alias("n"))
    sums = _with_counts_before(sums, low >> DIRECTORY_BITS, high >> DIRECTORY_BITS)
    counts = counts.withColumn("above", above).join(
        sums.select("tree", "version", F.col("word").alias("above"), F.col("before").alias("start"), "size"), ["tree", "version", "above"])
    earlier = Window.partitionBy("tree", "version", "above").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("before", F.col("start") + F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("above", "start")


def _placed(leaves: DataFrame) -> DataFrame:
    """leaves with `place`, counted from 0 in their tree, and `size`, the number of leaves in it."""
    leaves = leaves.withColumn("version", F.lit(1))
    bitmaps = saved(_bitmaps(leaves), "bitmaps")
    if not bitmaps.where(F.bit_count("bits") != F.col("n")).isEmpty() or not leaves.where("doc_id IS NULL").isEmpty():
        # A bit holds one row: further rows of an id go to bitmaps of their own, those without an id to the first.
        nth = F.row_number().over(Window.partitionBy("tree", "doc_id").orderBy("node", "item"))
        leaves = saved(leaves.withColumn("version", F.when(F.col("doc_id").isNull(), -nth).otherwise(nth)), "leaves")
        bitmaps = saved(_bitmaps(leaves), "bitmaps")
    low, high = bitmaps.agg(F.min("word"), F.max("word")).first()
    directory = _with_counts_before(bitmaps, low or 0, high or 0).drop("n")
    ranked = leaves.withColumn("word", F.shiftright(F.coalesce("doc_id", F.lit(0)), 6)).join(directory, ["tree", "version", "word"])
    below = F.expr("bits & ~shiftleft(-1L, cast(coalesce(doc_id, 0) & 63 AS int))")
    return ranked.select("tree", (F.col("before") + F.bit_count(below)).alias("place"), "size", "node", "item")


# ---------------------------------------------------------------- trees
def _next_level(nodes: Column) -> Column:
    """Digests of the runs of three nodes; the last run may be shorter."""
    return F.transform(F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(RUN)),
                       lambda i: F.sha2(F.array_join(F.slice(nodes, i + 1, F.lit(RUN)), ""), 256))


def _siblings(level: Column, place: Column) -> Column:
    """The other digests of a node's run, joined: those before it and those after it."""
    first = place - place % RUN
    others = [F.get(level, (first + k).cast("int")) for k in range(RUN)]
    return F.struct(F.concat_ws("", *(F.when(first + k < place, o) for k, o in enumerate(others))).alias("before"),
                    F.concat_ws("", *(F.when(first + k > place, o) for k, o in enumerate(others))).alias("after"))


def _fold(nodes: DataFrame, largest: int, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each node's item with its path to the root: the siblings of every level, lowest first.

    nodes has tree, place, size (of the tree), node and item. 729 neighbours meet in
    one row, which folds six levels; the rows' tops are the nodes of the next call.
    At the end `crown` takes each tree's top and returns, by tree, the path that goes on
    from there, with any further columns.
    """
    chunk = F.expr(f"place div {SLOTS}")
    rows = nodes.groupBy("tree", chunk.alias("chunk")).agg(
        F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("place", "node", "item"))).alias("slots"))
    # Only a tree that fits into one row ends within it; all others pass every level.
    needed = F.when(F.col("size") > SLOTS, LEVELS).otherwise(
        sum(((F.col("size") > RUN**i).cast("int") for i in range(LEVELS)), F.lit(0)))
    rows = rows.withColumn("depth", needed).withColumn("levels", F.aggregate(
        F.slice(F.array(*(F.lit(i) for i in range(LEVELS))), F.lit(1), F.col("depth")), F.array(F.col("slots.node")),
        lambda done, _: F.concat(done, F.array(_next_level(F.element_at(done, -1))))))
    rows = saved(rows, "tree")
    tops = rows.select("tree", F.col("chunk").alias("place"), F.ceil(F.col("size") / SLOTS).cast("long").alias("size"),
                       F.element_at("levels", -1)[0].alias("node"), F.col("chunk").alias("item"))
    if largest > SLOTS:
        above = _fold(tops, -(-largest // SLOTS), crown).withColumnRenamed("item", "chunk")
    else:
        above = crown(tops.select("tree", "node")).withColumn("chunk", F.lit(0).cast("long"))
    above = above.withColumnRenamed("path", "rest").drop("node")
    widths = F.slice(F.array(*(F.lit(RUN**i).cast("long") for i in range(LEVELS))), F.lit(1), F.col("depth"))

    def path(slot: Column) -> Column:
        own = F.transform(widths, lambda width, i: _siblings(
            F.get("levels", i), F.floor(slot["place"] % SLOTS / width).cast("long")))
        return F.concat(own, F.col("rest"))

    slots = F.transform("slots", lambda s: F.struct(s["item"].alias("item"), s["node"].alias("node"), path(s).alias("path")))
    carried = [c for c in above.columns if c not in ("tree", "chunk", "rest")]
    return rows.join(above, ["tree", "chunk"]).select("tree", *carried, F.inline(slots))


def build_manifest(documents: DataFrame, carried: Column | None = None) -> DataFrame:
    """Each document's doc_id, leaf, subroot (its source's digest), root and proof.

    proof lists the siblings level by level, lowest first: the joined digests
    `before` and `after` the document's own. `folded` recomputes the root from it.
    documents has the hashed columns; others are ignored. `carried` adds one column,
    `item`, computed from each document and small enough to travel with its digest.

    Every row is a leaf. Rows of a source without a doc_id come first, and rows that
    share one follow the first of them in an order of their own. Null is a source
    like any other. An empty table gives no rows.
    """
    item = F.struct("doc_id", (F.lit(None).cast("string") if carried is None else carried).alias("item"))
    leaves = saved(documents.select(field("source").alias("tree"), "source", "doc_id", leaf().alias("node"), item.alias("item")), "leaves")
    sources = leaves.select("tree", "source").distinct()
    placed = _placed(leaves.drop("source"))
    largest = leaves.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    no_path = F.array().cast("array<struct<before: string, after: string>>")

    def join_sources(tops: DataFrame) -> DataFrame:
        ordered = saved(append_surrogate_keys(tops.join(sources, "tree"), [F.col("source").cast("binary")], 0, "nth"), "sources")
        count = ordered.count()
        nodes = ordered.select(F.lit("").alias("tree"), (F.col("nth") - 1).cast("long").alias("place"),
                               F.lit(count).cast("long").alias("size"), "node", F.col("tree").alias("item"))
        whole = _fold(nodes, count, lambda top: top.select("tree", F.col("node").alias("root"), no_path.alias("path")))
        return whole.select(F.col("item").alias("tree"), F.col("node").alias("subroot"), "root", "path")

    found = _fold(placed, largest, join_sources)
    return found.select("item.doc_id", F.col("node").alias("leaf"), "subroot", "root", F.col("path").alias("proof"), "item.item")


def folded(leaf_digest: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and its proof lead to."""
    start = F.col(leaf_digest) if isinstance(leaf_digest, str) else leaf_digest
    return F.aggregate(proof, start, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def check_received(documents: DataFrame) -> DataFrame:
    """Whether each document's text, as it was received elsewhere, still fits the manifest.

    documents has `received` beside the hashed columns. folded_root is what the
    received text and the original's proof lead to; only an unchanged document
    leads to the root. proof_sha256 names the proof in a few characters.
    """
    received = leaf([F.col("received") if c == "text" else c for c in HASHED])
    manifest = build_manifest(documents, received)
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded("item", "proof").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
