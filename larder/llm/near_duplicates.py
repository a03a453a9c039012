"""Near-duplicate documents, by an inverted join of MinHash signature coordinates.

Two documents are linked when their sets of word shingles overlap by 0.8 or more
(Jaccard). The steps:

1. Every text becomes its distinct shingles and a signature: for each of K hash
   functions, the smallest hash. Texts with equal sets form one class, so a
   passage copied a million times is one node from here on.
2. A class is posted under each of its (coordinate, value) pairs. Pairs found in
   one class only cannot match anything and go at once.
3. Two classes must collide on at least T of K coordinates. So each class may
   leave out the T-1 most common of its pairs and still meet every partner on
   one of the rest. This is what keeps frequent words and shared passages from
   pairing everything with everything.
4. Within a posting list, all classes are first compared with a few leaders, and
   what links is joined into groups. Only classes still in different groups are
   then compared with each other, so copies that link to a leader are never
   paired among themselves, and no link that would join two groups is lost.
   Copies that stay just below the threshold do have to be tested pair by pair.
   A bitmap of each set bounds how many shingles two sets can share, which rules
   out most such pairs before the sets themselves are needed. For the classes that
   are left, a few bits of every shingle give a closer bound.
5. Every link is confirmed on the full shingle sets.

With K = 32 and T = 14, a pair of similarity 0.8 is overlooked about once in
800,000 times, and more alike pairs less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.llm.components import connected_components
from larder.llm.textwords import BLANKS, mix, seeds, shingle_hashes, span_hashes, text_blocks, word_spans
from larder.llm.work import read_table, saved, with_arrow_columns

COORDINATES = 32
MATCHES = 14
SIMILAR_PERCENT = 80
LEADER_ROUNDS = 2
LEADERS_DRAWN = 4
BITMAP_BITS = 1024


def _shingle_sets(texts: pa.Array, words: int) -> Iterator[list[np.ndarray]]:
    """Shingles of each text, one block of texts after the other."""
    for _, data, offsets in text_blocks(texts):
        starts, ends, by_text = word_spans(data, offsets, BLANKS)
        hashes = span_hashes(data, starts, ends)
        yield [shingle_hashes(hashes[a:b], words) for a, b in zip(by_text[:-1], by_text[1:])]


def _signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """Smallest hash of each set under each function; the function's number is mixed in."""
    out = np.zeros((len(sets), coordinates), np.uint64)
    filled = [i for i, s in enumerate(sets) if len(s)]
    if filled:
        flat = np.concatenate([sets[i] for i in filled])
        begins = np.cumsum([0, *(len(sets[i]) for i in filled[:-1])])
        for k, (factor, salt) in enumerate(zip(seeds(coordinates, 1) | np.uint64(1), seeds(coordinates, 2))):
            out[filled, k] = mix(np.minimum.reduceat((flat * factor) ^ (flat >> np.uint64(29)), begins) + salt)
    return out


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Each set's shingles as bits, in rows of 64-bit values; shingles can share a bit."""
    marked = np.zeros((len(sets), BITMAP_BITS), bool)
    for row, shingles in zip(marked, sets):
        row[shingles % np.uint64(BITMAP_BITS)] = True
    return np.packbits(marked, axis=1).view(np.int64)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.view(np.int64).ravel())


def sketch(documents: DataFrame, shingle_words: int = 5, coordinates: int = COORDINATES) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal shingle sets), signature and bitmap of each text."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        sizes, keys, signatures, bitmaps = [], [], [], []
        for sets in _shingle_sets(batch.column(0), shingle_words):
            sizes += [len(s) for s in sets]
            keys += [s.sum(dtype=np.uint64) ^ mix(np.bitwise_xor.reduce(s)[None] + np.uint64(len(s)))[0] if len(s) else np.uint64(0) for s in sets]
            signatures.append(_signatures(sets, coordinates))
            bitmaps.append(_bitmaps(sets))
        return [
            pa.array(np.array(sizes, np.int64)), pa.array(np.array(keys, np.uint64).view(np.int64)),
            _lists(np.concatenate(signatures)), _lists(np.concatenate(bitmaps)),
        ]

    return with_arrow_columns(
        documents.select("doc_id", "text"),
        "n_shingles long, set_key long, signature array<long>, bitmap array<long>", compute, ["text"],
    ).drop("text")


def _postings(classes: DataFrame, matches: int) -> DataFrame:
    """pair, node, spread, n_shingles, signature: the coordinate values under which a class has to be looked up.

    spread tells how widely the class's values are shared.
    """
    pairs = classes.select("node", F.explode("signature").alias("pair"))
    shared = pairs.groupBy("pair").agg(F.count("*").alias("posted")).where("posted > 1")
    rarest_first = F.sort_array(F.collect_list(F.struct("posted", "pair")))
    prefix = (
        pairs.join(shared, "pair").groupBy("node").agg(rarest_first.alias("pairs"))
        .where(F.size("pairs") >= matches)
        .withColumn("spread", F.aggregate("pairs", F.lit(0).cast("long"), lambda n, p: n + p["posted"]))
        .select("node", "spread", F.explode(F.expr(f"slice(pairs, 1, size(pairs) - {matches - 1})")).alias("p"))
    )
    # Seven bits of each coordinate are enough to compare signatures here: they can hide no collision.
    bytes_only = F.transform("signature", lambda v: v.bitwiseAND(F.lit(127).cast("long")).cast("tinyint"))
    return prefix.select("node", "spread", "p.pair").join(classes.withColumn("signature", bytes_only), "node").select(
        "pair", "node", "spread", "n_shingles", "signature"
    )


def _may_match(a: str, b: str, matches: int, percent: int) -> str:
    """SQL: the sizes allow the similarity, and the signatures collide often enough."""
    return (
        f"100 * least({a}.n_shingles, {b}.n_shingles) >= {percent} * greatest({a}.n_shingles, {b}.n_shingles)"
        f" AND size(filter(zip_with({a}.signature, {b}.signature, (x, y) -> x = y), x -> x)) >= {matches}"
    )


def _can_share_enough(a: str, b: str, percent: int) -> str:
    """SQL: the most shingles that two sets can share, by their bitmaps, would make them alike enough.

    Each shared bit stands for one shared shingle, and for more only where the
    smaller count of shingles hidden behind others allows it.
    """
    shared_bits = f"aggregate(zip_with({a}.bitmap, {b}.bitmap, (x, y) -> bit_count(x & y)), 0, (n, x) -> n + x)"
    return (
        f"({shared_bits} + least({a}.hidden, {b}.hidden)) * {100 + percent}"
        f" >= ({a}.n_shingles + {b}.n_shingles) * {percent}"
    )


def _ends(pairs: DataFrame) -> DataFrame:
    return saved(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "ends")


def _possible(pairs: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) that their bitmaps do not rule out."""
    needed = saved(bitmaps.join(_ends(pairs), "node", "left_semi"), "bitmaps")
    return (
        pairs.join(needed.alias("m"), F.expr("a = m.node")).join(needed.alias("l"), F.expr("b = l.node"))
        .where(_can_share_enough("m", "l", percent)).select("a", "b")
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets are alike enough."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(a, "a").join(b, "b")
        .where(both * 100 >= (F.size("of_a") + F.size("of_b") - both) * percent)
        .select("a", "b")
    )


def _leader_pairs(postings: DataFrame, groups: DataFrame, turn: int, matches: int, percent: int) -> DataFrame:
    """Each class with the leader of its posting list, where the two are in different groups.

    The first leaders are the classes whose values are shared most widely: in a
    group of edited copies that is the original, which is closest to all others.
    Later leaders are drawn by hash, a few different ones for each group.
    """
    posted = postings.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    drawn = F.xxhash64("node", F.pmod("pair", F.lit(LEADERS_DRAWN)), F.lit(turn))
    order = F.struct(drawn if turn else -F.col("spread"), F.col("node"))
    leaders = saved(
        posted.groupBy("pair").agg(
            F.min_by(F.struct("node", "group", "n_shingles", "signature"), order).alias("leader"), F.min("group").alias("low"), F.max("group").alias("high")
        ).where("low < high").select("pair", "leader.*"),
        "leaders",
    )
    return (
        posted.alias("m").join(leaders.alias("l"), F.expr(f"m.pair = l.pair AND m.group != l.group AND {_may_match('m', 'l', matches, percent)}"))
        .select(F.col("m.node").alias("a"), F.col("l.node").alias("b")).distinct()
    )


def _mixed_lists(postings: DataFrame, bitmaps: DataFrame, groups: DataFrame) -> DataFrame:
    """The posting lists that hold more than one group, with the bitmaps; main is a list's largest group."""
    posted = postings.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    sizes = posted.groupBy("pair", "group").agg(F.count("*").alias("n"))
    largest = saved(
        sizes.groupBy("pair").agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.count("*").alias("groups"))
        .where("groups > 1").select("pair", "main"),
        "largest",
    )
    return saved(posted.join(largest, "pair").join(bitmaps.drop("n_shingles"), "node"), "mixed")


def _with_partner(mixed: DataFrame, matches: int, percent: int) -> DataFrame:
    """Each class (node) that can be alike enough to one of another group in its posting lists.

    One of the two is always outside the list's largest group, so the large
    group is never compared with itself.
    """
    alike = F.expr(
        f"o.pair = m.pair AND o.group != m.group AND {_may_match('o', 'm', matches, percent)}"
        f" AND {_can_share_enough('o', 'm', percent)}")
    outside = mixed.where("group != main").alias("o")
    found = outside.join(mixed.alias("m"), alike, "left_semi").select("node")
    met = mixed.where("group = main").alias("m").join(outside, alike, "left_semi").select("node")
    return saved(found.union(met).distinct(), "ends")


def _remaining_pairs(mixed: DataFrame, sets: DataFrame, matches: int, percent: int) -> DataFrame:
    """All pairs of one posting list in different groups that can be alike enough.

    `sets` has the classes that come into question. Sixteen bits of each of their
    shingles are compared at once, so of edited copies that stay below the threshold
    hardly any pair is returned, however many of them there are.
    """
    short = F.array_distinct(F.transform("shingles", lambda x: (x.bitwiseAND(F.lit(65535)) - 32768).cast("smallint")))
    brief = saved(sets.select("node", short.alias("brief"), (F.size("shingles") - F.size(short)).alias("merged")), "brief")
    known = saved(mixed.join(brief, "node"), "compared")
    return (
        known.where("group != main").alias("o").join(known.alias("m"), F.expr(
            "o.pair = m.pair AND o.group != m.group AND (m.group = m.main OR o.node < m.node)"
            f" AND {_may_match('o', 'm', matches, percent)} AND {_can_share_enough('o', 'm', percent)}"
            f" AND (size(array_intersect(o.brief, m.brief)) + least(o.merged, m.merged)) * {100 + percent}"
            f" >= (o.n_shingles + m.n_shingles) * {percent}"))
        .select(F.col("o.node").alias("a"), F.col("m.node").alias("b")).distinct()
    )


def _no_rows(like: DataFrame, schema: str) -> DataFrame:
    return like.sparkSession.createDataFrame([], schema)


def _sets_of(ends: DataFrame, known: DataFrame, documents: DataFrame, words: int) -> DataFrame:
    """node and shingles of those of the classes `ends` that are not known yet."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        blocks = [pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())) for sets in _shingle_sets(batch.column(0), words)]
        return [pa.concat_arrays(blocks)]

    nodes = saved(ends.join(known, "node", "left_anti").withColumnRenamed("node", "doc_id"), "nodes")
    texts = documents.select("doc_id", "text").join(nodes, "doc_id", "left_semi")
    return saved(with_arrow_columns(texts, "shingles array<long>", compute, ["text"]).select(F.col("doc_id").alias("node"), "shingles"), "shingles")


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = SIMILAR_PERCENT,
    coordinates: int = COORDINATES,
    matches: int = MATCHES,
) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of documents (doc_id long, text).

    component_id is the smallest doc_id reachable over links, the document's own
    included, and kept marks the document that bears it. A text of fewer words
    than a shingle is one shingle; a null text or one without words has none and
    is linked with nothing. Rows of one doc_id count as one document. A row
    without doc_id is linked with nothing: it has no component and is kept.
    """
    rows = saved(sketch(documents, shingle_words, coordinates), "sketch")
    classes = saved(
        rows.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key", "n_shingles")
        .agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature"), F.first("bitmap").alias("bitmap")),
        "classes",
    )
    hidden = F.col("n_shingles") - F.aggregate("bitmap", F.lit(0), lambda n, x: n + F.bit_count(x))
    bitmaps = classes.select("node", "n_shingles", "bitmap", hidden.alias("hidden"))
    postings = saved(_postings(classes.select("node", "n_shingles", "signature"), matches), "postings")

    links, groups, sets = None, _no_rows(rows, "node long, component long"), _no_rows(rows, "node long, shingles array<long>")
    for turn in range(LEADER_ROUNDS + 1):
        if turn < LEADER_ROUNDS:
            pairs = _possible(saved(_leader_pairs(postings, groups, turn, matches, percent), "candidates"), bitmaps, percent)
        else:
            mixed = _mixed_lists(postings, bitmaps, groups)
            ends = _with_partner(mixed, matches, percent)
            sets = sets.union(_sets_of(ends, sets, documents, shingle_words))
            pairs = _remaining_pairs(mixed, sets.join(ends, "node", "left_semi"), matches, percent)
        pairs = saved(pairs, "pairs")
        if pairs.isEmpty():
            continue
        ends = _ends(pairs)
        sets = sets.union(_sets_of(ends, sets, documents, shingle_words))
        found = saved(_confirmed(pairs, sets.join(ends, "node", "left_semi"), percent), "links")
        links = found if links is None else links.union(found)
        groups = connected_components(links)

    by_class = saved(
        classes.join(groups, "node", "left").select("set_key", "n_shingles", F.coalesce("component", "node").alias("component_id")),
        "components",
    )
    found = rows.drop("signature", "bitmap").join(by_class, ["set_key", "n_shingles"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose two-word shingles overlap by 80 percent or more."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """documents with one of each group of near duplicates: the one with the smallest doc_id.

    Of rows that repeat a doc_id and its text, all stay or all go.
    """
    dropped = saved(near_duplicates(documents).where("NOT kept").select("doc_id"), "dropped")
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
