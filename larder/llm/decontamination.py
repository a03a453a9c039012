"""Benchmark decontamination: find test phrases in training text with an FM-index per shard.

The phrases are all windows of 13 consecutive words of the benchmark items (a
shorter item is one phrase). A shard is a block of training texts. Only stretches
whose words, and pairs of neighbouring words, all occur in some phrase can hold
a match, so a shard's index stores just those stretches. Every phrase is looked
up by backward search, its places are located, and the places' spans are merged
into the parts of the text to remove.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from larder.llm.fm_index import FMIndex
from larder.llm.textwords import NOT_ALPHANUMERIC, run_hashes, span_hashes, text_blocks, word_spans
from larder.llm.work import read_table, saved, with_arrow_columns

WINDOW_WORDS = 13
# A document is contaminated if at least one word in so many is hit.
ONE_WORD_IN = 20
# Benchmark text that a task holds at once; a larger benchmark is searched in several passes.
PHRASE_BYTES = 4 << 20


@dataclass(frozen=True)
class Phrases:
    """Distinct phrases of some benchmark items."""

    words: np.ndarray  # sorted hashes of the words in use; a word's number is its place + 1
    pairs: np.ndarray  # sorted hashes of neighbouring words
    phrases: np.ndarray  # word numbers, one phrase a row, padded with 0
    lengths: np.ndarray
    item_of: np.ndarray  # (phrase, item) links, sorted by phrase
    first_item: np.ndarray  # where each phrase's links begin
    item_ids: list[str | None]


def build_phrases(item_ids: list[str | None], texts: pa.Array, window: int = WINDOW_WORDS) -> Phrases:
    rows: dict[tuple[int, ...], set[int]] = {}
    for at, data, offsets in text_blocks(texts):
        starts, ends, by_text = word_spans(data, offsets, NOT_ALPHANUMERIC)
        hashes = span_hashes(data, starts, ends)
        for i, (a, b) in enumerate(zip(by_text[:-1], by_text[1:])):
            words = hashes[a:b].tolist()
            for k in range(max(len(words) - window, 0) + 1 if words else 0):
                rows.setdefault(tuple(words[k : k + window]), set()).add(at + i)
    lengths = np.array([len(r) for r in rows], np.int64)
    flat = np.array([w for r in rows for w in r], np.uint64)
    used = np.unique(flat)
    phrases = np.zeros((len(rows), window), np.int64)
    phrases[np.arange(window) < lengths[:, None]] = np.searchsorted(used, flat) + 1
    within = np.ones(max(len(flat) - 1, 0), bool)
    within[np.cumsum(lengths)[:-1] - 1] = False
    links = [sorted(items) for items in rows.values()]
    return Phrases(
        used, np.unique(run_hashes(flat, 2)[within]), phrases, lengths,
        np.array([i for items in links for i in items], np.int64), np.cumsum([0, *map(len, links)]), item_ids,
    )


def _member(sorted_values: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is among the sorted ones, and its place there."""
    if not len(sorted_values):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    place = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return sorted_values[place] == values, place


def find_phrases(hashes: np.ndarray, by_text: np.ndarray, p: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end word and phrase of every occurrence in one shard."""
    none = np.zeros(0, np.int64)
    if not len(p.lengths) or not len(hashes):
        return none, none, none
    known, number = _member(p.words, hashes)
    # A stretch goes on while both words are known and are neighbours in some phrase of the same text.
    joined = np.zeros(len(hashes), bool)
    near = np.flatnonzero(known[1:] & known[:-1]) + 1
    pair = run_hashes(np.stack([hashes[near - 1], hashes[near]], 1).ravel(), 2)[::2] if len(near) else hashes[:0]
    joined[near] = _member(p.pairs, pair)[0]
    joined[by_text[:-1][by_text[:-1] < len(hashes)]] = False
    begin = np.flatnonzero(known & ~joined)
    stretch = np.cumsum(known & ~joined) - 1
    size = np.bincount(stretch[known], minlength=len(begin))
    kept = known & (size[np.maximum(stretch, 0)] >= p.lengths.min()) if len(begin) else known
    word = np.flatnonzero(kept)
    if not len(word):
        return none, none, none
    # Stretches are parted by a symbol that no phrase has.
    gap = np.diff(stretch[word], prepend=stretch[word[0]]) != 0
    place = np.arange(len(word)) + np.cumsum(gap)
    parting = len(p.words) + 1
    text, origin = np.full(place[-1] + 1, parting, np.int64), np.zeros(place[-1] + 1, np.int64)
    text[place], origin[place] = number[word] + 1, word
    index = FMIndex(text, parting)
    low, high = index.search(p.phrases, p.lengths)
    found = np.maximum(high - low, 0)
    phrase = np.repeat(np.arange(len(found)), found)
    row = np.arange(len(phrase)) - np.repeat(np.cumsum(found) - found, found) + low[phrase]
    start = origin[index.locate(row)]
    return start, start + p.lengths[phrase], phrase


def _search(texts: pa.Array, before: pa.Array, p: Phrases) -> list[pa.Array]:
    """Adds one set of phrases' findings to what earlier passes found."""
    n_words, out = [], []
    earlier = before.to_pylist()
    for at, data, offsets in text_blocks(texts):
        starts, ends, by_text = word_spans(data, offsets, NOT_ALPHANUMERIC)
        start, end, phrase = find_phrases(span_hashes(data, starts, ends), by_text, p)
        text = np.searchsorted(by_text, start, side="right") - 1
        order = np.lexsort((end, start, text))
        cuts = np.searchsorted(text[order], np.arange(len(offsets)))
        n_words.append(np.diff(by_text))
        for i in range(len(offsets) - 1):
            old = earlier[at + i] or {"spans": [], "items": []}
            mine = order[cuts[i] : cuts[i + 1]]
            if len(mine):
                spans = [(s["first"], s["end"]) for s in old["spans"]]
                spans += zip((start[mine] - by_text[i]).tolist(), (end[mine] - by_text[i]).tolist())
                items = {j for q in np.unique(phrase[mine]) for j in p.item_of[p.first_item[q] : p.first_item[q + 1]]}
                names = {p.item_ids[j] for j in items} - {None}
                old = {"spans": _merged(spans), "items": sorted(names.union(old["items"]))}
            out.append(old)
    return [pa.array(np.concatenate(n_words)), pa.array(out, before.type)]


def _merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    merged: list[dict[str, int]] = []
    for first, end in sorted(spans):
        if merged and first <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], end)
        else:
            merged.append({"first": first, "end": end})
    return merged


def mark_contamination(documents: DataFrame, benchmark: DataFrame, phrase_bytes: int = PHRASE_BYTES) -> DataFrame:
    """documents with n_words, spans, items, n_hit and contaminated.

    spans are the word ranges (first, end) that benchmark phrases cover, merged;
    items the ids of the items they come from, sorted as text; n_hit counts the
    covered words. A document is contaminated if it has a hit and at least one
    word in 20 is hit. A null text has no words. An item without text finds
    nothing, and one without an id counts its hits but is not named. Every row
    is kept, repeated ones too; columns of these names are replaced.

    The benchmark is split into parts of about `phrase_bytes` of text. Each part
    is one pass over the documents, so any size of benchmark fits into a task.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL").distinct()
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // phrase_bytes
    state = "struct<spans: array<struct<first: long, end: long>>, items: array<string>>"
    marked = documents.withColumn("_found", F.lit(None).cast(state))
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        phrases = build_phrases(chosen["item_id"].to_pylist(), chosen["text"].combine_chunks())
        shared = spark.sparkContext.broadcast([getattr(phrases, f.name) for f in fields(phrases)])

        def compute(batch: pa.RecordBatch, shared=shared) -> list[pa.Array]:
            return _search(batch.column(0), batch.column(1), Phrases(*shared.value))

        if part:
            marked = saved(marked, "contamination")
        marked = with_arrow_columns(marked, f"n_words long, _found {state}", compute, ["text", "_found"])
    hit: Column = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    result = marked.withColumns({"spans": F.col("_found.spans"), "items": F.col("_found.items")}).withColumn("n_hit", hit)
    return result.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * ONE_WORD_IN >= F.col("n_words"))).drop("_found")


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return mark_contamination(documents, read_table(spark, folder, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated", "spans",
    )


def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """documents without the contaminated ones."""
    marked = mark_contamination(documents, read_table(spark, folder, "benchmark"))
    return marked.where("NOT contaminated").select(*documents.columns)
