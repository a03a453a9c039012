"""Document fingerprints: bottom-k sketches of shingle hashes.

A fingerprint keeps the k smallest hashes of a text's shingles. Two fingerprints
estimate how alike their texts are (resemblance), how much of one stands in the
other (containment), and how many distinct shingles a text has. The fingerprint
of a text in parts is the merge of its parts' fingerprints, so a text of any
size can be sketched piecewise.

A fingerprint is printable text: 8 characters for each kept hash, smallest
first. It is complete, and then exact, if it has fewer than k hashes.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from larder.llm.textwords import BLANKS, shingle_hashes, span_hashes, text_blocks, word_spans

# Hashes kept. The standard error of a resemblance near one half is then about 0.03.
KEPT = 256
SHINGLE_WORDS = 5
# Hashes have 48 bits, which base64 writes in 8 characters.
_BITS = 48
_CHARACTERS = 8


def _encode(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode("ascii")


def _decode(fingerprint: str | None) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(fingerprint or ""), np.uint8).reshape(-1, _BITS // 8)
    return np.pad(raw, ((0, 0), (2, 0))).reshape(-1).view(">u8").astype(np.uint64)


def sketch_texts(texts: pa.Array, words: int = SHINGLE_WORDS, kept: int = KEPT) -> list[str]:
    """Fingerprint of each text; that of a null text or one without words is empty."""
    out = []
    for _, data, offsets in text_blocks(texts):
        starts, ends, by_text = word_spans(data, offsets, BLANKS)
        hashes = span_hashes(data, starts, ends)
        for a, b in zip(by_text[:-1], by_text[1:]):
            shingles = shingle_hashes(hashes[a:b], words) >> np.uint64(64 - _BITS)
            out.append(_encode(np.unique(shingles[: 2 * kept])[:kept]))
    return out


def fingerprint(text: Column | str, words: int = SHINGLE_WORDS, kept: int = KEPT) -> Column:
    """Fingerprint of a text column. Equal texts have equal fingerprints.

    Words are parted by blanks, and A-Z count as a-z. A text of fewer words than
    a shingle is one shingle.
    """

    @F.arrow_udf("string")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(sketch_texts(texts, words, kept), pa.string())

    return run(text)


def merged(a: np.ndarray, b: np.ndarray, kept: int = KEPT) -> np.ndarray:
    """Sketch of the union of two sketched sets."""
    return np.union1d(a, b)[:kept]


def count_of(sketch: np.ndarray, kept: int = KEPT) -> float:
    """Estimated number of distinct shingles; exact for a complete sketch."""
    return float(len(sketch)) if len(sketch) < kept else (kept - 1) * float(1 << _BITS) / max(float(sketch[kept - 1]), 1.0)


def resemblance_of(a: np.ndarray, b: np.ndarray, kept: int = KEPT) -> float:
    """Estimated share of both texts' shingles that they have in common; 1 for two empty sets."""
    union = merged(a, b, kept)
    return float(np.isin(union, np.intersect1d(a, b, assume_unique=True), assume_unique=True).mean()) if len(union) else 1.0


def containment_of(a: np.ndarray, b: np.ndarray, kept: int = KEPT) -> float:
    """Estimated share of a's shingles that b has too; 1 for an empty a."""
    if not len(a):
        return 1.0
    common = resemblance_of(a, b, kept) * count_of(merged(a, b, kept), kept)
    return min(common / count_of(a, kept), 1.0)


def resemblance(a: Column | str, b: Column | str, kept: int = KEPT) -> Column:
    """Estimated resemblance, 0 to 1, of the texts behind two fingerprint columns. A null one is empty."""

    @F.arrow_udf("double")
    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([resemblance_of(_decode(x), _decode(y), kept) for x, y in zip(left.to_pylist(), right.to_pylist())], pa.float64())

    return run(a, b)


def containment(a: Column | str, b: Column | str, kept: int = KEPT) -> Column:
    """Estimated share, 0 to 1, of the first text's shingles that stand in the second."""

    @F.arrow_udf("double")
    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([containment_of(_decode(x), _decode(y), kept) for x, y in zip(left.to_pylist(), right.to_pylist())], pa.float64())

    return run(a, b)


def shingle_count(a: Column | str, kept: int = KEPT) -> Column:
    """Estimated number of distinct shingles of a fingerprint's text."""

    @F.arrow_udf("double")
    def run(sketches: pa.Array) -> pa.Array:
        return pa.array([count_of(_decode(x), kept) for x in sketches.to_pylist()], pa.float64())

    return run(a)


def merge_fingerprints(a: Column | str, b: Column | str, kept: int = KEPT) -> Column:
    """Fingerprint of two parts together."""

    @F.arrow_udf("string")
    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([_encode(merged(_decode(x), _decode(y), kept)) for x, y in zip(left.to_pylist(), right.to_pylist())], pa.string())

    return run(a, b)


def compare_texts(texts: DataFrame) -> DataFrame:
    """Fingerprints of text and edited, and their likeness to each other and to next_text.

    texts has doc_id, text, edited and next_text. Every row is kept; a null text
    is empty. Other columns pass through unless a result has their name.
    """
    sketched = texts.withColumns({
        "n_chars": F.length(F.coalesce("text", F.lit(""))).cast("long"),
        "edited_sha256": F.sha2(F.coalesce("edited", F.lit("")), 256),
        "fingerprint": fingerprint("text"),
        "edited_fingerprint": fingerprint("edited"),
        "_next": fingerprint("next_text"),
    })
    return sketched.withColumns({
        "near_edited": resemblance("fingerprint", "edited_fingerprint"),
        "near_next": resemblance("fingerprint", "_next"),
    }).drop("text", "edited", "next_text", "_next")
