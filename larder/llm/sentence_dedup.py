"""Removal of passages that repeat across documents, by hashed runs of words.

Two kinds of runs are hashed. Every few consecutive sentences are one, so short
repeated passages are found as well. Sentences can be longer than a passage, or
the text can lack punctuation. So runs of a fixed number of words are taken too,
at places that depend on the nearby words alone: any passage of PASSAGE_WORDS
words holds such a run, wherever it starts and whatever surrounds it.

A run that occurs more than once in the corpus is a copy everywhere but at its
first place (smallest doc_id, then earliest in the text), and the words that a
copy covers are removed. Overlapping runs together cover a passage of any
length, so no passage has to be found as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.llm.textwords import BLANKS, run_hashes, span_hashes, text_blocks, word_spans
from larder.llm.work import read_table, saved, with_arrow_columns

# A sentence ends after a word that ends in one of these, and at a line's end.
SENTENCE_ENDS = b".!?"
# Consecutive sentences in a run, and the fewest words that a run must hold.
RUN_SENTENCES = 3
RUN_WORDS = 12
# A repeated passage of this many words is found whatever its punctuation.
PASSAGE_WORDS = 51
# Of this many neighbouring runs of words, the one with the smallest hash is taken. A power
# of two. At most one word less than this stays at either end of a repeated passage.
NEIGHBOURS = 8
PLACED_WORDS = PASSAGE_WORDS - NEIGHBOURS + 1


def _sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, first bytes and len+1 word offsets of the texts; each sentence's first word, len+1 sentence offsets."""
    starts, ends, by_text = word_spans(data, offsets, BLANKS)
    hashes = span_hashes(data, starts, ends)
    if not len(starts):
        return hashes, starts, by_text, np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    is_end = np.zeros(256, bool)
    is_end[list(SENTENCE_ENDS)] = True
    lines = np.searchsorted(np.flatnonzero(data == 0x0A), starts)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(by_text))
    new = np.ones(len(starts), bool)
    new[1:] = is_end[data[ends[:-1] - 1]] | (lines[1:] != lines[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return hashes, starts, by_text, first, np.searchsorted(first, by_text)


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and end of every run of one block of texts, by first word; len+1 word offsets of the texts."""
    hashes, _, by_text, first, sentences = _sentences(data, offsets)
    # A run's hash comes from sums over its words, each weighed by its place in the run.
    up, down = _places(len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])

    def hashed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return run_hashes(((sums[b] - sums[a]) * down[a]) ^ (b - a).astype(np.uint64), 1)

    # A run has RUN_SENTENCES sentences, or as many more as it takes to hold RUN_WORDS words.
    bounds = np.append(first, len(hashes))
    stop = np.maximum(np.arange(len(first)) + RUN_SENTENCES, np.searchsorted(bounds, first + RUN_WORDS))
    whole = np.flatnonzero(stop <= np.repeat(sentences[1:], np.diff(sentences)))
    begin, end = first[whole], bounds[stop[whole]]
    run = hashed(begin, end)

    at = np.flatnonzero(np.arange(len(hashes)) + PLACED_WORDS <= np.repeat(by_text[1:], np.diff(by_text)))
    placed = hashed(at, at + PLACED_WORDS)
    taken = _smallest_nearby(placed, at, len(hashes))
    begin = np.concatenate([begin, at[taken]])
    order = np.argsort(begin, kind="stable")
    end = np.concatenate([end, at[taken] + PLACED_WORDS])
    return np.concatenate([run, placed[taken]])[order], begin[order], end[order], by_text


def _smallest_nearby(values: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Whether each value, at its place among n, is the smallest of some NEIGHBOURS places in a row.

    Places without a value count as largest, so the first and the last run of a text are always taken.
    """
    edge = NEIGHBOURS - 1
    nearby = np.full(n + 2 * edge, np.iinfo(np.uint64).max, np.uint64)
    nearby[at + edge] = values
    for pick in (np.minimum, np.maximum):
        step = 1
        while step < NEIGHBOURS:
            nearby = pick(nearby[:-step], nearby[step:])
            step *= 2
    return nearby[at] == values


def _places(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse."""
    factor = 0xD1342543DE82EF95
    tables = []
    for base in (factor, pow(factor, -1, 1 << 64)):
        steps = np.full(max(n, 1), base, np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps, dtype=np.uint64))
    return tables[0], tables[1]


def repeatable_runs(documents: DataFrame) -> DataFrame:
    """doc_id, run (hash), first and last: every run and the words of the text that it covers."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        out = []
        for _, data, offsets in text_blocks(batch.column(0)):
            run, begin, end, by_text = _runs(data, offsets)
            cut = np.searchsorted(begin, by_text)
            shift = np.repeat(by_text[:-1], np.diff(cut))
            items = pa.StructArray.from_arrays(
                [pa.array(run.view(np.int64)), pa.array((begin - shift).astype(np.int32)), pa.array((end - 1 - shift).astype(np.int32))],
                names=["run", "first", "last"],
            )
            out.append(pa.ListArray.from_arrays(cut.astype(np.int32), items))
        return [pa.concat_arrays(out)]

    found = with_arrow_columns(
        documents.select("doc_id", "text"), "runs array<struct<run: long, first: int, last: int>>", compute, ["text"]
    )
    return found.select("doc_id", F.inline("runs"))


def _without(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
    """Texts without the words of their spans; counts of sentences and of those that went whole."""
    texts_out, sentences, removed = [], [], []
    covered = spans.to_pylist()
    for at, data, offsets in text_blocks(texts):
        _, starts, by_text, first, by_sentence = _sentences(data, offsets)
        for i in range(len(offsets) - 1):
            a, b = by_text[i], by_text[i + 1]
            raw = data[offsets[i] : offsets[i + 1]]
            n_gone = 0
            if covered[at + i]:
                gone = np.zeros(b - a, bool)
                for span in covered[at + i]:
                    gone[span["first"] : span["last"] + 1] = True
                n_gone = int(np.logical_and.reduceat(gone, first[by_sentence[i] : by_sentence[i + 1]] - a).sum())
                # A word reaches to the next one's start, so the blanks after it go with it.
                edges = np.append(starts[a:b], offsets[i + 1]) - offsets[i]
                raw = raw[np.append(np.ones(edges[0], bool), np.repeat(~gone, np.diff(edges)))]
            texts_out.append(raw.tobytes().decode("utf-8"))
            sentences.append(by_sentence[i + 1] - by_sentence[i])
            removed.append(n_gone)
    return [pa.array(texts_out, pa.string()), pa.array(sentences, pa.int64()), pa.array(removed, pa.int64())]


def remove_repeated_runs(documents: DataFrame) -> DataFrame:
    """documents with repeated passages cut from text; adds n_sentences and n_removed.

    n_removed counts the sentences that went whole; a passage can also start or
    end within a sentence. The first occurrence stays, so texts that repeat
    nothing come back unchanged. A document that is a copy throughout keeps its
    row with an empty text. A null text stays null, and texts of fewer sentences
    and words than a run are never changed. Rows without a doc_id are left as
    they are. Rows that repeat a doc_id are one document read twice: they do not
    count as copies of each other.
    """
    runs = saved(repeatable_runs(documents.where("doc_id IS NOT NULL")), "runs")
    # Most runs occur once. Counting moves only their hashes; places move for the others alone.
    again = saved(runs.groupBy("run").count().where("count > 1").select("run"), "again")
    shared = saved(runs.join(again, "run"), "shared")
    place = F.struct("doc_id", "first")
    repeated = saved(
        shared.groupBy("run").agg(F.min(place).alias("kept"), F.max(place).alias("latest"))
        .where("kept < latest").select("run", F.col("kept.doc_id").alias("kept_doc"), F.col("kept.first").alias("kept_first")),
        "repeated",
    )
    copies = (
        shared.join(repeated, "run").where("doc_id != kept_doc OR first != kept_first")
        .groupBy("doc_id", "first").agg(F.max("last").alias("last"))
    )
    spans = saved(copies.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("_spans")), "spans")
    columns = [c for c in documents.columns if c.lower() not in ("n_sentences", "n_removed")]
    marked = documents.select(*columns).join(spans, "doc_id", "left")

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        text, *counts = _without(batch.column(0), batch.column(1))
        return [pa.compute.if_else(batch.column(0).is_null(), None, text), *counts]

    cut = with_arrow_columns(marked, "text string, n_sentences long, n_removed long", compute, ["text", "_spans"])
    return cut.select(*columns, "n_sentences", "n_removed")


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the passages removed that an earlier document, or its own text, already has."""
    return remove_repeated_runs(read_table(spark, folder, "documents"))


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """documents without repeated passages; one that was nothing but repeats goes."""
    cut = remove_repeated_runs(documents)
    return cut.where("n_removed = 0 OR n_removed < n_sentences").select(*documents.columns)
