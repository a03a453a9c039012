"""Ranked lexical search: the best documents for each query, by the terms that they share.

The index is a table of segments, each with the posting lists of some documents.
A task searches a segment by reading the lists of a query's terms from the highest
impact down, level by level. Between levels it knows for each document the least
and the greatest score that are still possible. It stops once every document that
could be among the best has its final score; no list is ever read at random. The
segments' best are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from larder.llm.textwords import NOT_ALPHANUMERIC, span_hashes, text_blocks, word_spans
from larder.llm.work import read_table, saved

BEST = 50
# Query text searched for in one pass over the index.
QUERY_BYTES = 4 << 20
# Postings of a segment, about 10 MB of text.
SEGMENT_POSTINGS = 1 << 20
# Segments that a task searches, and so holds in memory, at a time (on average).
TASK_SEGMENTS = 4
# Segments are few and large rows. Parquet would gather 100 of them before it looks at their size.
SEGMENT_FILES = {"parquet.block.size": 16 << 20, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1}
# Share of a segment's postings read by the end of each level.
READ_SHARES = (1 / 32, 1 / 4, 1)


# ---------------------------------------------------------------- index
def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins in sorted columns."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _postings(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts: index of the first, words of each text, then text, term and frequency of each posting."""
    for at, data, offsets in text_blocks(texts):
        starts, ends, by_text = word_spans(data, offsets, NOT_ALPHANUMERIC)
        terms = span_hashes(data, starts, ends)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(by_text))
        order = np.lexsort((terms, text))
        first = _runs(text[order], terms[order])
        yield at, np.diff(by_text), text[order][first], terms[order][first], np.diff(first, append=len(order))


def build_index(documents: DataFrame, segment_postings: int = SEGMENT_POSTINGS) -> DataFrame:
    """Segments of an index over all whole texts of documents (doc_id, text).

    Terms are runs of digits, letters and non-ASCII characters, with A-Z taken as
    a-z, and are kept as hashes. A segment has doc_ids and their n_words; the sorted terms
    with n_docs, the length of each one's list; and the lists, end to end: the
    document's position and the term's frequency. Documents without terms are left
    out. Repeated rows are documents of their own.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_ids array<{kind}>, n_words array<long>, terms array<long>, n_docs array<int>, "
              "positions array<int>, frequencies array<int>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, words, parts, size, count = [], [], [], 0, 0

        def segment() -> pa.RecordBatch:
            position, terms, frequency = (np.concatenate(c) for c in zip(*parts))
            order = np.argsort(terms, kind="stable")
            first = _runs(terms[order])
            columns = [pa.concat_arrays(ids), np.concatenate(words), terms[order][first].view(np.int64),
                       np.diff(first, append=len(order)).astype(np.int32), position[order].astype(np.int32), frequency[order].astype(np.int32)]
            arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns]
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), a) for a in arrays],
                ["doc_ids", "n_words", "terms", "n_docs", "positions", "frequencies"])

        for batch in batches:
            for at, n_words, text, terms, frequency in _postings(batch.column(1)):
                kept = np.flatnonzero(n_words)
                if not len(kept):
                    continue
                ids.append(batch.column(0).take(pa.array(at + kept)))
                words.append(n_words[kept])
                parts.append((np.searchsorted(kept, text) + count, terms, frequency))
                size, count = size + len(terms), count + len(kept)
                if size >= segment_postings:
                    yield segment()
                    ids, words, parts, size, count = [], [], [], 0, 0
        if count:
            yield segment()

    return documents.select("doc_id", "text").mapInArrow(run, schema)


# ---------------------------------------------------------------- queries
class Queries:
    """Distinct terms of some queries. weights belongs to terms; the terms of query i are
    `chosen[first[i]:first[i + 1]]`, as places in terms."""

    def __init__(self, names: list, texts: pa.Array):
        number = {name: i for i, name in enumerate(dict.fromkeys(names))}
        owner, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for at, _, text, terms, _ in _postings(texts):
            owner.append(np.array([number[names[at + i]] for i in range(text.max() + 1)])[text] if len(text) else owner[0])
            found.append(terms)
        pairs = np.unique(np.rec.fromarrays([np.concatenate(owner), np.concatenate(found)]))
        self.names = list(number)
        self.terms, self.chosen = np.unique(pairs["f1"], return_inverse=True)
        self.first = np.searchsorted(pairs["f0"], np.arange(len(number) + 1))
        self.weights = np.zeros(len(self.terms), np.int64)


def _lists(segment: dict[str, np.ndarray], terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each term's list in a segment; a term that it lacks has length 0."""
    known = segment["terms"].view(np.uint64)
    place = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    lengths = np.where(known[place] == terms, segment["n_docs"][place], 0).astype(np.int64)
    return (np.cumsum(segment["n_docs"], dtype=np.int64) - segment["n_docs"])[place], lengths


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for each range, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def _segments(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
    for i in range(batch.num_rows):
        yield {name: batch.column(name)[i].values if name == "doc_ids" else batch.column(name)[i].values.to_numpy() for name in batch.schema.names}


class ImpactLists:
    """A segment's lists for some terms, each from the highest impact down and cut into the same levels."""

    def __init__(self, segment: dict[str, np.ndarray], terms: np.ndarray, n_docs: int, n_words: int):
        # A long document's terms count less, relative to the mean length. Python integers don't overflow.
        length = np.array([50 + 50 * int(n) * n_docs // n_words for n in segment["n_words"]], np.int64)
        starts, self.lengths = _lists(segment, terms)
        entries = _ranges(starts, self.lengths)
        document, frequency = segment["positions"][entries].astype(np.int64), segment["frequencies"][entries].astype(np.int64)
        impact = 1_000_000_000 * frequency // (1000 * frequency + 20 * length[document])
        term = np.repeat(np.arange(len(terms)), self.lengths)
        order = np.lexsort((-impact, term))
        self.document, self.impact = document[order], impact[order]
        self.starts, self.size = np.cumsum(self.lengths) - self.lengths, len(length)
        # Lists are read down to these impacts, level by level.
        falling = -np.sort(-impact)
        self.floors = [int(falling[int(len(falling) * s) - 1]) if s < 1 and len(falling) * s >= 1 else 0 for s in READ_SHARES]
        level = np.searchsorted(-np.array(self.floors[:-1]), -self.impact, side="left")
        counts = np.bincount(term * len(self.floors) + level, minlength=len(terms) * len(self.floors))
        self.read = np.cumsum(counts.reshape(-1, len(self.floors)), axis=1)

    def best(self, terms: np.ndarray, weights: np.ndarray, count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that can be among the `count` best, with their final scores, all at least `least`."""
        held = self.lengths[terms] > 0
        terms, weights = terms[held], weights[held]
        low, seen = np.zeros(self.size), np.zeros(self.size)
        before = np.zeros(len(terms), np.int64)
        for level, floor in enumerate(self.floors):
            after = self.read[terms, level]
            part = _ranges(self.starts[terms] + before, after - before)
            weight = np.repeat(weights, after - before).astype(float)
            low += np.bincount(self.document[part], weight * self.impact[part], self.size)
            seen += np.bincount(self.document[part], weight, self.size)
            # What a list that has ended lacks, it lacks for good.
            ended = (after == self.lengths[terms]) & (weights > 0)
            whole = _ranges(self.starts[terms[ended]], self.lengths[terms[ended]])
            seen -= np.bincount(self.document[whole], np.repeat(weights[ended], self.lengths[terms[ended]]).astype(float), self.size)
            terms, weights, before = terms[~ended], weights[~ended], after[~ended]
            # An unread entry's impact is below the floor of this level.
            high = low + max(floor - 1, 0) * (weights.sum() - seen)
            last = np.partition(low, -count)[-count] if len(low) > count else 0
            possible = np.flatnonzero(high >= max(last, least))
            if (high[possible] == low[possible]).all():
                break
        return possible, low[possible].astype(np.int64)


def search(index: DataFrame, queries: DataFrame, best: int = BEST, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The `best` documents for each query: item_id, rank, doc_id and score.

    index is a saved table of segments; queries has item_id and text. A term weighs
    more the fewer documents have it, and each counts once for a query. Scores are
    whole numbers; equal ones are ranked by ascending doc_id, and documents without
    a score above 0 are left out. Rows that share an item_id are one query. Queries
    without terms find nothing. Queries are searched in parts of about `query_bytes`
    of text, each one pass over the index.
    """
    spark = index.sparkSession
    id_type = queries.schema["item_id"].dataType.simpleString()
    doc_type = index.schema["doc_ids"].dataType.elementType.simpleString()
    totals = index.agg(F.sum(F.size("doc_ids")), F.sum(F.aggregate("n_words", F.lit(0).cast("long"), lambda a, b: a + b)), F.count("*")).first()
    queries = queries.select("item_id", "text").where("text IS NOT NULL")
    parts = 1 + (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // query_bytes
    found = None
    for part in range(parts):
        chosen = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toArrow()
        asked = Queries(chosen["item_id"].to_pylist(), chosen["text"].combine_chunks())
        _weigh(index, asked, totals[0] or 0)
        hits = _search_part(index, asked, totals, best, f"item_id {id_type}, doc_id {doc_type}, score long", chosen.schema.field("item_id").type)
        found = hits if found is None else found.unionByName(hits)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def _weigh(index: DataFrame, asked: Queries, n_docs: int) -> None:
    """Set the queries' weights from the number of documents that hold each term."""
    shared = index.sparkSession.sparkContext.broadcast(asked.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for segment in _segments(batch):
                total += _lists(segment, shared.value)[1]
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["place", "n"])

    # One row for each term of this part of the queries.
    rows = index.select("terms", "n_docs").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    weighed = rows.select("place", F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("n") + 1))).alias("weight")).toArrow()
    asked.weights[weighed["place"].to_numpy()] = weighed["weight"].to_numpy()


def dealt_segments(index: DataFrame, segments: int) -> DataFrame:
    """The index with few segments in each task, however large its files are.

    Spark hands a task's rows to Python together, so they take memory together.
    """
    return index.repartition(1 + segments // TASK_SEGMENTS, "doc_ids")


def _search_part(index: DataFrame, asked: Queries, totals, best: int, schema: str, id_type: pa.DataType) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast(vars(asked))
    n_docs, n_words, segments = totals

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = shared.value
        # Scores that a query's best documents of earlier segments have reached.
        reached = [np.zeros(0, np.int64)] * len(q["names"])
        for batch in batches:
            for segment in _segments(batch):
                lists = ImpactLists(segment, q["terms"], n_docs, n_words)
                for i, name in enumerate(q["names"]):
                    terms = q["chosen"][q["first"][i] : q["first"][i + 1]]
                    least = int(reached[i][0]) if len(reached[i]) == best else 1
                    documents, scores = lists.best(terms, q["weights"][terms], best, least)
                    if not len(documents):
                        continue
                    reached[i] = np.sort(np.concatenate([reached[i], scores]))[-best:]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(documents), id_type), segment["doc_ids"].take(pa.array(documents)), pa.array(scores)],
                        ["item_id", "doc_id", "score"])

    return dealt_segments(index, segments).mapInArrow(run, schema)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    index = saved(build_index(read_table(spark, folder, "documents")), "index", SEGMENT_FILES)
    return search(index, read_table(spark, folder, "benchmark"))
