"""Packed sequences hold every token of every document once, and have no gaps."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
import tokenizers

from larder.llm import packing

ODD_TEXTS = [
    None, "", " ", "   ", "a  b", "a   b \n c", "x\n\n  y", "\n \n", "tail  ", " lead", "it's we'll\tgo", "<|endoftext|> and <|endoftext|>",
    "né  　 漢字 1234 5,6!?", "a\x1c\x1d b\x85 c", "\r\n\r\nx", "no" * 400, "word " * 3000,
]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


@pytest.mark.parametrize("name", [packing.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_ids_are_those_of_the_tokenizers_library(tokenizer, name):
    tokenizer = os.path.join(os.path.dirname(tokenizer), name)
    with open(tokenizer, "rb") as file:
        encode = packing.encoder(file.read())
    whole = tokenizers.Tokenizer.from_file(tokenizer)
    pick = random.Random(3)
    made = ["".join(pick.choices(["a", "é", " ", "  ", "\n", "\t", "1", ",", "'s", " ", "\x1f", "漢"], k=40)) for _ in range(3000)]
    for text in [t or "" for t in ODD_TEXTS] + made:
        assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("capacity", [16, 1024])
def test_every_token_lies_in_one_piece(spark, tokenizer, capacity):
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS * 3)] + [(None, "one two", "x"), (5, "again", "x")]
    data = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    pieces = packing.pack(data, tokenizer, capacity).collect()
    whole = tokenizers.Tokenizer.from_file(tokenizer)
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id].append((p.start, ids, p.doc_tokens))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity and end & (end - 1) == 0
    for name, text, _ in rows:
        if name != 5:
            parts = sorted(documents[name])
            assert sum((ids for _, ids, _ in parts), []) == whole.encode(text or "", add_special_tokens=False).ids + [0]
            assert {n for _, _, n in parts} == {sum(len(ids) for _, ids, _ in parts)}
    assert sum(len(ids) for _, ids, _ in documents[5]) == sum(len(whole.encode(t or "").ids) + 1 for n, t, _ in rows if n == 5)
    assert packing.pack(data.limit(0), tokenizer).collect() == []


def test_few_sequences_are_short(spark, tokenizer):
    pick = random.Random(1)
    data = spark.createDataFrame([(i, " ".join(pick.choices("abcdefgh", k=pick.randint(1, 900)))) for i in range(300)], "doc_id long, text string")
    pieces = packing.pack(data.coalesce(1), tokenizer)
    lengths = [r[0] for r in pieces.groupBy("sequence_id").sum("length").select("sum(length)").collect()]
    assert sum(n < packing.CAPACITY for n in lengths) <= sum(range(11))


def test_capacity_must_be_a_power_of_two(spark, tokenizer):
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([(1, "a")], "doc_id long, text string"), tokenizer, 1000)
