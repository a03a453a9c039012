"""Decontamination, fingerprints, token counts, URL rules, chat format and mixing, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
import shutil
import tempfile

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from larder.llm import chat_format, decontamination, fingerprints, mixing, token_counts, url_rules
from larder.llm.fm_index import FMIndex


def test_fm_index_finds_every_occurrence():
    pick = np.random.default_rng(2)
    for size, symbols in ((1, 1), (40, 2), (300, 5), (300, 200)):
        text = pick.integers(1, symbols + 1, size)
        phrases = pick.integers(1, symbols + 1, (60, 4))
        lengths = pick.integers(1, 5, 60)
        index = FMIndex(text, symbols)
        low, high = index.search(phrases, lengths)
        for p, n, a, b in zip(phrases, lengths, low, high):
            places = [i for i in range(size - n + 1) if (text[i : i + n] == p[:n]).all()]
            assert sorted(index.locate(np.arange(a, max(a, b))).tolist()) == places


def hits(text, items):
    """Words, hit words and items of a text, by trying every window at every place."""
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
    hit, found = set(), set()
    for name, item in items:
        own = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (item or "").lower())
        for k in range(max(len(own) - 13, 0) + 1 if own else 0):
            window = own[k : k + 13]
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found |= {str(name)} - {"None"}
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("phrase_bytes", [1 << 20, 120])
def test_contamination_equals_brute_force(spark, phrase_bytes):
    pick = random.Random(7)
    words = [f"w{i}" for i in range(30)]
    items = [(i, " ".join(pick.choices(words, k=pick.choice([3, 13, 20])))) for i in range(12)] + [(99, None), (98, "--"), (None, "w1 w2 w3")]
    rows = [(i, " ".join(pick.choices(words, k=50) + items[i % 12][1].split()[: 4 + i] + pick.choices(words, k=9))) for i in range(40)]
    rows += [(100, None), (101, ""), (102, items[0][1].upper().replace(" ", ", ")), (None, items[1][1]), (102, "w1")]
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, spans string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.mark_contamination(documents, benchmark, phrase_bytes).collect()
    assert len(got) == len(rows)
    for r in got:
        n, hit, found = hits(r.text, items)
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == (n, hit, found, hit > 0 and 20 * hit >= n)


def test_fingerprints_estimate_likeness(spark):
    a, b = " ".join(f"a{i}" for i in range(3000)), " ".join(f"b{i}" for i in range(1000))
    rows = [(a, a + " " + b), (a, a), (a, b), (None, ""), ("One two", "one  TWO"), (a, None)]
    data = spark.createDataFrame(rows, "x string, y string").select(fingerprints.fingerprint("x").alias("x"), fingerprints.fingerprint("y").alias("y"))
    got = data.select(
        fingerprints.resemblance("x", "y").alias("near"), fingerprints.containment("x", "y").alias("inside"),
        fingerprints.shingle_count("x").alias("n"), (F.col("x") == F.col("y")).alias("same"),
    ).collect()
    assert [r.same for r in got] == [False, True, False, True, True, False]
    assert abs(got[0].near - 0.75) < 0.1 and got[0].inside > 0.85 and abs(got[0].n - 2996) < 600
    assert [r.near for r in got[1:]] == [1.0, 0.0, 1.0, 1.0, 0.0]


def test_merged_parts_have_the_fingerprint_of_the_whole(spark):
    words = [f"a{i}" for i in range(2000)]
    # The parts overlap by a shingle less one word, so that no shingle is lost.
    row = spark.createDataFrame([(" ".join(words), " ".join(words[:1004]), " ".join(words[1000:]))], "w string, a string, b string").select(
        *(fingerprints.fingerprint(c).alias(c) for c in "wab")
    )
    assert row.select(fingerprints.merge_fingerprints("a", "b") == F.col("w")).first()[0]


@pytest.mark.parametrize("file", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_token_counts_come_from_the_tokenizer_and_are_stored(spark, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    texts = ["Hello  world", None, "", "<s> </s> <|endoftext|>", "ÄÖ 漢字 \U0001f600", "a " * 30_000, "Hello  world"]
    cache = os.path.join(tempfile.mkdtemp(prefix="run-"), "counts")
    if file.endswith(".model"):
        count = sentencepiece.SentencePieceProcessor(model_file=path).encode
    else:
        whole = tokenizers.Tokenizer.from_file(path)
        count = lambda text: whole.encode(text, add_special_tokens=False).ids
    expected = [len(count(t or "")) for t in texts]
    for upto, stored in ((3, 2), (7, 5), (7, 5)):
        data = spark.createDataFrame(list(enumerate(texts[:upto])), "doc_id long, text string")
        got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(data, path, cache).collect()}
        assert [got[i] for i in range(upto)] == expected[:upto]
        assert spark.read.parquet(cache).count() == stored


def test_tokenizers_of_one_name_are_told_apart(spark):
    folder, counts = tempfile.mkdtemp(prefix="run-"), []
    data = spark.createDataFrame([(1, "Hello there, half-known words")], "doc_id long, text string")
    for i, file in enumerate(("byte_bpe_50k.json", "word_bpe_49k.json")):
        os.mkdir(f"{folder}/{i}")
        shutil.copyfile(os.path.join(os.environ["TOKENIZER_DIR"], file), f"{folder}/{i}/tokenizer.json")
        expected = tokenizers.Tokenizer.from_file(f"{folder}/{i}/tokenizer.json").encode(data.first().text, add_special_tokens=False)
        counts.append((token_counts.count_tokens(data, f"{folder}/{i}/tokenizer.json", f"{folder}/counts").first().n_tokens, len(expected.ids)))
    assert all(a == b for a, b in counts)


def test_url_rules(spark):
    urls = {
        "https://a.example.net/en/1": "example.net/en/", "http://EXAMPLE.net/EN/1": "net/", "https://net/": "net/", "https://x.net": None,
        "https://myexample.com/de/": None, "https://a.b.example.com/de/?x#y": "example.com/de/", "https://w.org/fr/a/b": "org/fr/",
        "https://w.org?u=/fr/": None, "no scheme.net/": None, "": None, None: None, "https://" + "a." * 3000 + "net/" + "/" * 9000: "net/",
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, None])], "page_id long, url string, rule string")
    rules = spark.createDataFrame([*url_rules.PAGE_RULES, (None, "/", "block"), ("org", None, "block")], "host string, path string, verdict string")
    got = url_rules.judge_urls(pages, rules).collect()
    assert len(got) == len(urls) + 1 and {r.url: r.rule for r in got} == urls
    verdicts = {h + p: v for h, p, v in url_rules.PAGE_RULES}
    assert all(r.verdict == verdicts.get(r.rule, "allow") for r in got)
    assert {(r.host, r.path) for r in got if r.url == "http://EXAMPLE.net/EN/1"} == {("example.net", "/EN/1")}


def test_chats_can_be_read_back(spark):
    # Made-up turns with the template's own marks in them.
    odd = ["</turn>", "<turn>assistant<text>", "\\l<\\s", "\\\\", "", None, "plain"]
    rows = [(c, t, role, odd[(c + t) % 7]) for c in range(9) for t, role in enumerate(["system", "user", "assistant", "user", "assistant", "user"][: c + 1])]
    rows += [(50, 0, "assistant", "a"), (50, 0, "assistant", "a"), (None, 1, None, "x")]
    data = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat_format.format_chats(data).withColumn("turns", chat_format.read_turns("formatted"))
    by_id = {}
    for r in sorted(examples.collect(), key=lambda r: r.example):
        by_id.setdefault(r.conv_id, []).append(r)
    for c in {r[0] for r in rows}:
        turns = [(r or "", t or "") for _, _, r, t in sorted((x for x in rows if x[0] == c), key=lambda x: x[1])]
        found = by_id[c]
        assert [tuple(t) for t in found[-1].turns] == turns
        replies = [i for i, (role, _) in enumerate(turns) if role == "assistant"]
        trained = found if replies and replies[-1] == len(turns) - 1 else found[:-1]
        assert [[tuple(t) for t in e.turns] for e in trained] == [turns[: i + 1] for i in replies]
        for e, i in zip(trained, replies):
            part = e.formatted[e.loss_start : e.loss_start + e.loss_chars]
            assert part.replace("\\l", "<").replace("\\s", "\\") == turns[i][1]


def test_copies_follow_a_poisson_distribution(spark):
    sizes = {"big": 20_000, "small": 2_000, None: 1_000}
    data = None
    for k, (source, n) in enumerate(sizes.items()):
        part = spark.range(n).select((F.col("id") + k * 100_000).alias("doc_id"), F.lit("t").alias("text"), F.lit(source).cast("string").alias("source"), F.lit("x").alias("copy"))
        data = part if data is None else data.union(part)
    weights = spark.createDataFrame([("big", 1.0), ("small", 3.0), ("absent", 5.0)], "source string, weight double")
    rates = mixing.source_rates(data, weights)
    mean = {r.source: r.rate for r in rates.collect()}
    assert mean["small"] == pytest.approx(3 / 4 * 23_000 / 2_000) and mean[None] == 0
    mixed = mixing.mix_sources(data, rates)
    counts = {(r.source, r.n): r["count"] for r in mixed.groupBy("doc_id", "source").agg(F.count("*").alias("n")).groupBy("source", "n").count().collect()}
    for source in ("big", "small"):
        for n in range(1, 12):
            expected = sizes[source] * math.exp(-mean[source]) * mean[source] ** n / math.factorial(n)
            assert abs(counts.get((source, n), 0) - expected) < 5 * math.sqrt(expected) + 3
    assert not any(source is None for source, _ in counts)
    assert mixing.mix_sources(data.limit(0), rates).count() == 0


def test_very_large_rates_are_drawn_quickly_and_right(spark):
    data = spark.createDataFrame([(i, "rare", None if i == 3 else f"text {i}") for i in range(4)], "doc_id long, source string, text string")
    rates = spark.createDataFrame([("rare", 100_000.0)], "source string, rate double")
    copies = {r.doc_id: r["count"] for r in mixing.mix_sources(data, rates).groupBy("doc_id").count().collect()}
    # Five standard deviations of a Poisson number with this mean.
    assert len(copies) == 4 and all(abs(n - 100_000) < 5 * 100_000**0.5 for n in copies.values())
    assert len(set(copies.values())) > 1
