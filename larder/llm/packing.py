"""Packing documents into training sequences of a fixed length.

Harmonic packing: a class holds the pieces that fill one half, one quarter, ... of
a sequence, and a sequence of that class takes exactly two, four, ... of them. A
document gives as many whole sequences as it fills; the rest is cut into one piece
for each class that it needs, largest first. So sequences have no gaps, and every
task fills its own without knowing of the others.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.llm.work import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
CAPACITY = 1024  # a power of two
END_ID = 0

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

# Where byte-level BPE files split a text before they join bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces sent on together.
_ROWS = 4096


def _byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a byte-level file: itself if it prints, else the next one from 256 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}


def _as_ranks(settings: dict):
    """The same tokenizer for tiktoken, which is about four times as fast; None if it can't be one.

    It must be plain byte-level BPE whose ids follow the order in which bytes are joined.
    """
    import tiktoken

    splits, model = settings.get("pre_tokenizer") or {}, settings["model"]
    special = {t["content"]: t["id"] for t in settings.get("added_tokens", [])}
    plain = (
        splits.get("type") == "ByteLevel" and splits.get("use_regex", True) and not splits.get("add_prefix_space")
        and not settings.get("normalizer") and model.get("type") == "BPE" and not model.get("ignore_merges")
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in settings.get("added_tokens", []))
    )
    if not plain:
        return None
    joined = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    if [model["vocab"][m] for m in joined] != list(range(256, 256 + len(joined))):
        return None
    symbols = _byte_symbols()
    ranks = {bytes(symbols[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encoder(tokenizer: bytes) -> Callable[[str], bytes]:
    """A function from a text to its ids, as little-endian 32-bit numbers.

    tokenizer is the content of a tokenizers file, and the ids are those that the library
    tokenizers gives: without special tokens around the text, but special strings in it count.
    """
    import numpy as np
    import tokenizers

    ranks = _as_ranks(json.loads(tokenizer))
    if ranks is not None:
        return lambda text: ranks.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
    loaded = tokenizers.Tokenizer.from_buffer(tokenizer)
    loaded.no_truncation()
    loaded.no_padding()
    return lambda text: np.array(loaded.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def cuts(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of a document's pieces: whole sequences, then halves, quarters, ... as needed."""
    whole, rest = divmod(tokens, capacity)
    return [capacity] * whole + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


class _Sequences:
    """Sequences that one task is filling: at most one open for each class."""

    def __init__(self, part: int, capacity: int):
        self.next_id, self.capacity = part << 33, capacity
        self.open: dict[int, list[tuple]] = {}

    def add(self, length: int, piece: tuple) -> Iterator[tuple]:
        """The finished sequence's pieces, if this one fills it."""
        waiting = self.open.setdefault(length, [])
        waiting.append(piece)
        if len(waiting) * length == self.capacity:
            yield from self._closed(length, waiting)
            waiting.clear()

    def finish(self) -> Iterator[tuple]:
        """What is left over, in shorter sequences whose lengths are powers of two."""
        for length, waiting in self.open.items():
            at = 0
            for count in cuts(len(waiting), self.capacity):
                yield from self._closed(length, waiting[at : at + count])
                at += count

    def _closed(self, length: int, pieces: list[tuple]) -> Iterator[tuple]:
        for i, piece in enumerate(pieces):
            yield (*piece, self.next_id, i * length)
        self.next_id += 1


def pack(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The documents' pieces, each with its place in a sequence of at most `capacity` tokens.

    tokenizer is a tokenizers file on the driver. A document's tokens are those of
    its whole text and then `end_id`. Each row has doc_id; start, length and ids
    (little-endian 32-bit numbers) of the piece; doc_tokens, the document's length;
    and sequence_id and offset, where the piece lies. Only a sequence at the end of
    a task can be shorter than `capacity`; its length is a power of two then.

    A null or empty text is `end_id` alone. Repeated rows are packed each for itself.
    Columns besides doc_id and text are left out.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    with open(tokenizer, "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, {PIECES}"
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequences, rows = None, None, []
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

        def flushed(kind: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(names)
            rows.clear()
            types = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        kind = None
        for batch in batches:
            if encode is None and batch.num_rows:
                encode, kind = encoder(shared.value), batch.column(0).type
                sequences = _Sequences(batch.column(2)[0].as_py(), capacity)
            for i in range(batch.num_rows):
                name, start = batch.column(0)[i].as_py(), 0
                ids = encode(batch.column(1)[i].as_py() or "") + end
                for length in cuts(len(ids) // 4, capacity):
                    piece = (name, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4)
                    rows.extend(sequences.add(length, piece))
                    start += length
                    if len(rows) >= _ROWS:
                        yield flushed(kind)
        if sequences is not None:
            rows.extend(sequences.finish())
            yield flushed(kind)

    return documents.select("doc_id", "text", F.spark_partition_id().cast("long").alias("part")).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the training sequences.

    tokenizer defaults to the byte-level file in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack(read_table(spark, folder, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
