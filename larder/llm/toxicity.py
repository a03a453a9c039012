"""Toxicity by multiple-instance learning: document labels train a scorer of sentences.

A label says that a document is toxic, not which sentence makes it so. Every
sentence gets a logistic score from its words, and a document's probability is
the noisy-or of them: it is toxic unless every sentence is clean. Training
pushes the blame to the words that toxic documents share, so the fitted scorer
also locates the offending sentences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.llm.textwords import NOT_ALPHANUMERIC, span_hashes, text_blocks, word_spans
from larder.llm.work import read_table, training_fold, with_arrow_columns

# Sentences end at these bytes: full stop, exclamation and question mark, line end.
SENTENCE_ENDS = b".!?\n"
# Bytes that count as a word's stem, which inflected forms share.
STEM_BYTES = 4
# Words and stems share this many weights by hash.
WEIGHTS = 1 << 18
# Sentences less likely toxic than this do not add up: thousands of them would make any long text toxic.
LEAST_DOUBT = 0.1
# Labelled documents used for fitting, chosen by hash of their id.
TRAINING_ROWS = 8_000


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # one per word or stem bucket
    bias: float  # score of a sentence without telling words


@dataclass(frozen=True)
class _Sentences:
    """Features of a block of texts, and where its sentences and texts begin."""

    buckets: np.ndarray  # two for each word: the word's and its stem's
    first: np.ndarray  # feature of each sentence
    text: np.ndarray  # index of each sentence's text
    start: np.ndarray  # first and last byte of each sentence's words
    end: np.ndarray


def _sentences(data: np.ndarray, offsets: np.ndarray) -> _Sentences:
    starts, ends, by_text = word_spans(data, offsets, NOT_ALPHANUMERIC)
    stems = span_hashes(data, starts, np.minimum(ends, starts + STEM_BYTES)) + np.uint64(1)
    both = np.stack([span_hashes(data, starts, ends), stems], axis=1).ravel()
    buckets = (both % np.uint64(WEIGHTS)).astype(np.int32)
    is_end = np.zeros(256, bool)
    is_end[list(SENTENCE_ENDS)] = True
    stops = np.flatnonzero(is_end[data])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(by_text))
    sentence = np.searchsorted(stops, starts)
    new = np.ones(len(starts), bool)
    new[1:] = (sentence[1:] != sentence[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return _Sentences(buckets, 2 * first, text[first], starts[first], ends[np.append(first[1:], len(starts)) - 1] if len(first) else first)


def _logits(s: _Sentences, weights: np.ndarray, bias: float) -> np.ndarray:
    """Score of each sentence, in which a word counts once."""
    telling = np.flatnonzero(weights[s.buckets])
    sentence = np.searchsorted(s.first, telling, side="right") - 1
    found = np.unique(sentence * WEIGHTS + s.buckets[telling])
    return np.bincount(found // WEIGHTS, weights[found % WEIGHTS], len(s.first)) + bias


def _totals(z: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """-log of the chance that a text is clean, for n texts: of its doubtful sentences, or else of its worst one."""
    each = np.logaddexp(0, z)
    worst = np.zeros(n)
    np.maximum.at(worst, text, each)
    return np.maximum(worst, np.bincount(text, np.where(each >= -np.log1p(-LEAST_DOUBT), each, 0), n))


def fit(texts: pa.Array, toxic: np.ndarray, rounds: int = 100, step: float = 1.0, sparsity: float = 0.5) -> ToxicityModel:
    """Fit sentence weights to document labels by proximal Adagrad on the noisy-or likelihood.

    A word counts once in a sentence. `sparsity` is the L1 penalty, in units of
    one toxic document's pull; it keeps words without a say at exactly zero.
    Without texts, or with labels of one kind only, the model says "not toxic"
    (or "toxic") of every document that has words.
    """
    toxic = toxic.astype(bool)
    if not len(toxic) or toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(WEIGHTS, np.float32), 20.0 if len(toxic) and toxic.all() else -20.0)
    # Blocks of whole texts are gone through one by one, so working memory does not grow with the sample.
    blocks = []
    for first, data, offsets in text_blocks(texts):
        s = _sentences(data, offsets)
        of = np.repeat(np.arange(len(s.first)), np.diff(np.append(s.first, len(s.buckets))))
        found = np.unique(of * WEIGHTS + s.buckets)
        if len(found):
            sentence = (found // WEIGHTS).astype(np.int32)
            begins = np.flatnonzero(np.diff(sentence, prepend=-1))
            blocks.append(((found % WEIGHTS).astype(np.int32), sentence, begins, s.text, slice(first, first + len(offsets) - 1)))
    weights, bias = np.zeros(WEIGHTS), -10.0 if blocks else -20.0
    share = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    penalty = sparsity * 0.5 / toxic.sum()
    seen, seen_bias = np.zeros(WEIGHTS), 1e-12
    for _ in range(rounds if blocks else 0):
        down, down_bias = np.zeros(WEIGHTS), 0.0
        for feature, sentence, begins, text, rows in blocks:
            z = np.add.reduceat(weights[feature], begins) + bias
            total = np.bincount(text, np.logaddexp(0, z), rows.stop - rows.start)
            slope = np.where(toxic[rows], -1 / np.maximum(np.expm1(np.minimum(total, 50)), 1e-9), 1.0) * share[rows]
            by_sentence = slope[text] / (1 + np.exp(-np.clip(z, -50, 50)))
            down += np.bincount(feature, by_sentence[sentence], WEIGHTS)
            down_bias += by_sentence.sum()
        if not seen.any():
            seen += (0.05 * np.abs(down).max()) ** 2
        seen += down**2
        rate = step / np.sqrt(seen)
        weights -= rate * down
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * penalty, 0)
        seen_bias = max(seen_bias, down_bias**2)
        bias -= 0.1 * step * down_bias / np.sqrt(seen_bias)
    return ToxicityModel(weights.astype(np.float32), float(bias))


def fit_from_labels(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most `rows` labelled documents outside the held-out fold, the first by hash of their id."""
    sample = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & (training_fold("doc_id") != 0))
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    # The sample has at most `rows` rows of two numbers, so it can go to every task.
    found = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic").toArrow()
    return fit(found["text"].combine_chunks(), found["toxic"].to_numpy())


def score_documents(documents: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """documents with `score`, the probability that the text is toxic, and `offending`.

    `offending` lists the sentences that alone reach `least`. Whole texts are
    scored, and harmless sentences do not raise the score, however many they are.
    A null or empty text, or one without words, has score 0 and no offending
    sentence. Every row is kept, repeated ones too; columns already called
    `score` or `offending` are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        weights, bias = shared.value
        scores, found = [], []
        for _, data, offsets in text_blocks(batch.column(0)):
            s = _sentences(data, offsets)
            z = _logits(s, weights, bias)
            scores.append(-np.expm1(-_totals(z, s.text, len(offsets) - 1)))
            hits: list[list[str]] = [[] for _ in offsets[1:]]
            for i in np.flatnonzero(1 / (1 + np.exp(-np.clip(z, -50, 50))) >= least):
                hits[s.text[i]].append(data[s.start[i] : s.end[i]].tobytes().decode("utf-8", "replace"))
            found += hits
        return [pa.array(np.concatenate(scores)), pa.array(found, pa.list_(pa.string()))]

    return with_arrow_columns(documents, "score double, offending array<string>", compute, ["text"])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity: doc_id, held_out, score, predicted, offending sentences.

    The scorer learns from labelled documents outside the held-out fold.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_from_labels(documents, read_table(spark, folder, "labels"))
    return score_documents(documents, model).select(
        "doc_id",
        (training_fold("doc_id") == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "offending",
    )


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """documents without those whose toxicity reaches one half."""
    model = fit_from_labels(documents, read_table(spark, folder, "labels"))
    return score_documents(documents, model).where("score < 0.5").select(*documents.columns)
