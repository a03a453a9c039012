"""Language identification by a small convolutional network over bytes.

Texts are cut into windows of fixed length. Filters of several widths slide over
a window's bytes; the strongest response of each filter in the window goes to a
softmax over the languages. The probabilities of a text are the mean over all of
its windows, weighed by the letters they hold. The network is trained in numpy
on windows of labelled texts.
"""

from __future__ import annotations

import unicodedata
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.llm.textwords import text_blocks
from larder.llm.work import read_table, training_fold, with_arrow_columns

WINDOW_BYTES = 128
WIDTHS = (2, 3, 4)
FILTERS = 16  # of each width
EMBEDDING = 8  # numbers that stand for a byte
# Labelled documents used for fitting, chosen by hash of their id.
TRAINING_ROWS = 4_000
NO_LANGUAGE = "und"


@dataclass
class ByteNetwork:
    languages: list[str]
    embedding: np.ndarray  # 256 x EMBEDDING
    filters: list[np.ndarray]  # per width: (width * EMBEDDING) x FILTERS
    biases: list[np.ndarray]
    output: np.ndarray  # all filters x languages
    output_bias: np.ndarray


def windows(data: np.ndarray, offsets: np.ndarray, size: int = WINDOW_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes cut into rows of `size`, the last row of a text padded with blanks; each row's text."""
    lengths = np.diff(offsets)
    rows = -(-lengths // size)
    text = np.repeat(np.arange(len(lengths)), rows)
    first = np.cumsum(rows) - rows
    out = np.full(int(rows.sum()) * size, 0x20, np.uint8)
    out[np.arange(len(data)) + np.repeat(first * size - offsets[:-1], lengths)] = data
    lower = out + np.uint8(0x20) * ((out >= 0x41) & (out <= 0x5A))
    return lower.reshape(-1, size), text


def _pooled(net: ByteNetwork, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Strongest responses, where they are, and the embedded patches they came from."""
    embedded = net.embedding[rows]
    best, places, patches = [], [], []
    for weights, bias in zip(net.filters, net.biases):
        width = len(weights) // embedded.shape[2]
        steps = rows.shape[1] - width + 1
        patch = np.concatenate([embedded[:, k : k + steps] for k in range(width)], axis=2)
        response = patch @ weights + bias
        place = response.argmax(axis=1)
        best.append(np.take_along_axis(response, place[:, None], axis=1)[:, 0])
        places.append(place)
        patches.append(patch)
    return np.concatenate(best, axis=1), places, patches


def _softmax(scores: np.ndarray) -> np.ndarray:
    up = np.exp(scores - scores.max(axis=1, keepdims=True))
    return up / up.sum(axis=1, keepdims=True)


def probabilities(net: ByteNetwork, rows: np.ndarray, batch: int = 1024) -> np.ndarray:
    """Probability of each language for each window."""
    out = np.zeros((len(rows), len(net.languages)), np.float32)
    # Filters of each width as one sum of looked-up tables: what byte b adds at place k.
    tables = [
        np.stack([net.embedding @ w[k * EMBEDDING : (k + 1) * EMBEDDING] for k in range(len(w) // EMBEDDING)]) for w in net.filters
    ]
    for at in range(0, len(rows), batch):
        part, best = rows[at : at + batch], []
        for table, bias in zip(tables, net.biases):
            steps = part.shape[1] - len(table) + 1
            response = table[0][part[:, :steps]]
            for k in range(1, len(table)):
                response += table[k][part[:, k : k + steps]]
            best.append(response.max(axis=1) + bias)
        out[at : at + batch] = _softmax(np.maximum(np.concatenate(best, axis=1), 0) @ net.output + net.output_bias)
    return out


def fit(texts: pa.Array, languages: list[str], passes: int = 3, step: float = 0.003, batch: int = 128, windows_each: int = 8) -> ByteNetwork:
    """Train on up to `windows_each` windows, evenly spread, of each text, with Adam."""
    names = sorted(set(languages)) or [NO_LANGUAGE]
    random = np.random.default_rng(0)
    scale = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    net = ByteNetwork(
        names, random.standard_normal((256, EMBEDDING)).astype(np.float32) * 0.5, [scale(w * EMBEDDING, FILTERS) for w in WIDTHS],
        [np.zeros(FILTERS, np.float32) for _ in WIDTHS], scale(FILTERS * len(WIDTHS), len(names)), np.zeros(len(names), np.float32),
    )
    rows, wanted = [], []
    for at, data, offsets in text_blocks(texts):
        cut, text = windows(data, offsets)
        first, count = np.searchsorted(text, np.arange(len(offsets) - 1)), np.bincount(text, minlength=len(offsets) - 1)
        for i in np.flatnonzero(count):
            chosen = first[i] + np.unique(np.linspace(0, count[i] - 1, windows_each).astype(int))
            rows.append(cut[chosen])
            wanted += [names.index(languages[at + i])] * len(chosen)
    if len(names) < 2 or not rows:
        return net
    rows, wanted = np.concatenate(rows), np.array(wanted)
    weights = [net.embedding, *net.filters, *net.biases, net.output, net.output_bias]
    means, squares, turn = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    share = len(wanted) / len(names) / np.maximum(np.bincount(wanted, minlength=len(names)), 1)
    for _ in range(passes):
        order = random.permutation(len(rows))
        for chosen in np.array_split(order, max(len(order) // batch, 1)):
            part, truth = rows[chosen], wanted[chosen]
            best, places, patches = _pooled(net, part)
            active = np.maximum(best, 0)
            error = _softmax(active @ net.output + net.output_bias)
            error[np.arange(len(truth)), truth] -= 1
            error *= share[truth, None] / len(truth)
            back = (error @ net.output.T) * (best > 0)
            d_embedding, d_filters, d_biases = np.zeros_like(net.embedding), [], []
            for j, (width, place, patch) in enumerate(zip(WIDTHS, places, patches)):
                own = back[:, j * FILTERS : (j + 1) * FILTERS]
                seen = np.take_along_axis(patch, place[:, :, None], axis=1)  # window x filter x (width * EMBEDDING)
                d_filters.append(np.einsum("nf,nfe->ef", own, seen))
                d_biases.append(own.sum(axis=0))
                to_bytes = own[:, :, None] * net.filters[j].T[None]
                for k in range(width):
                    bytes_there = np.take_along_axis(part, place + k, axis=1)
                    np.add.at(d_embedding, bytes_there, to_bytes[:, :, k * EMBEDDING : (k + 1) * EMBEDDING])
            turn += 1
            slopes = [d_embedding, *d_filters, *d_biases, active.T @ error, error.sum(axis=0)]
            for w, slope, mean, square in zip(weights, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                w -= step * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-8)
    return net


def fit_from_labels(documents: DataFrame, rows: int = TRAINING_ROWS) -> ByteNetwork:
    """Fit on at most `rows` documents with a language outside the held-out fold, the first by hash of their id."""
    known = documents.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & (training_fold("doc_id") != 0))
    chosen = known.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # At most `rows` ids, so they can go to every task.
    found = known.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id").select("text", "lang").toArrow()
    return fit(found["text"].combine_chunks(), found["lang"].to_pylist())


def _has_letter(raw: bytes) -> bool:
    return any(unicodedata.category(c)[0] == "L" for c in raw.decode("utf-8", "replace"))


def predict_languages(documents: DataFrame, net: ByteNetwork) -> DataFrame:
    """documents with lang_pred and score, the mean probability of that language.

    Whole texts are read. A null text, or one without any letter, gets `und` and
    score 0. Every row is kept, repeated ones too; columns of these names are
    replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(astuple(net))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        model = ByteNetwork(*shared.value)
        letters = np.zeros(256, np.float32)
        letters[[*range(0x61, 0x7B), *range(0xC3, 0x100)]] = 1
        names, scores = [], []
        for _, data, offsets in text_blocks(batch.column(0)):
            rows, text = windows(data, offsets)
            weight = letters[rows].sum(axis=1) + 1e-3
            found = probabilities(model, rows) * weight[:, None]
            n = len(offsets) - 1
            total = np.maximum(np.bincount(text, weight, n), 1e-9)
            mean = np.stack([np.bincount(text, column, n) for column in found.T], axis=1) / total[:, None]
            plain = np.bincount(text, letters[rows].sum(axis=1), n)
            best = mean.argmax(axis=1)
            for i in range(n):
                told = plain[i] > 0 and data[offsets[i] : offsets[i + 1]].max() < 0x80 or _has_letter(data[offsets[i] : offsets[i + 1]].tobytes())
                names.append(model.languages[best[i]] if told else NO_LANGUAGE)
                scores.append(min(float(mean[i, best[i]]), 1.0) if told else 0.0)
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return with_arrow_columns(documents, "lang_pred string, score double", compute, ["text"])


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language: doc_id, held_out, lang_pred and score.

    The network learns from documents with a known language outside the held-out fold.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    net = fit_from_labels(documents)
    return predict_languages(documents.select("doc_id", "text"), net).select(
        "doc_id", (training_fold("doc_id") == 0).alias("held_out"), "lang_pred", "score"
    )
