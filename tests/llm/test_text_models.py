"""Toxicity and language models on held-out accuracy, and on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from larder.llm import language, toxicity


def made_up_labels(n=400, seed=1):
    """Texts of neutral words; one sentence of each toxic text has a word from a small set."""
    pick, rows = random.Random(seed), []
    for i in range(n):
        parts = [[f"word{pick.randrange(300)}" for _ in range(8)] for _ in range(pick.randrange(1, 30))]
        toxic = i % 5 == 0
        if toxic:
            pick.choice(parts)[3] = pick.choice(["blarg", "snurf", "grotzen", "grotzig"])
        rows.append((". ".join(" ".join(p) for p in parts), int(toxic)))
    return rows


def test_toxicity_is_learnt_and_located(spark):
    train, held = made_up_labels(), made_up_labels(200, seed=2)
    model = toxicity.fit(pa.array([t for t, _ in train]), np.array([y for _, y in train]))
    data = spark.createDataFrame([(i, t, y) for i, (t, y) in enumerate(held)], "doc_id long, text string, score int")
    got = {r.doc_id: r for r in toxicity.score_documents(data, model).collect()}
    right = [(got[i].score >= 0.5) == bool(y) for i, (_, y) in enumerate(held)]
    assert sum(right) >= 0.97 * len(held)
    found = [s for r in got.values() for s in r.offending]
    assert found and sum(any(w in s for w in ("blarg", "snurf", "grotz")) for s in found) >= 0.95 * len(found)


def test_toxicity_of_odd_texts(spark):
    train = made_up_labels()
    model = toxicity.fit(pa.array([t for t, _ in train]), np.array([y for _, y in train]))
    data = spark.createDataFrame([(1, None), (2, ""), (3, "..!?"), (None, "blarg"), (5, "word1 " * 50_000)], "doc_id long, text string")
    got = {r.doc_id: (r.score, r.offending) for r in toxicity.score_documents(data, model).collect()}
    assert got[1] == got[2] == got[3] == (0.0, [])
    assert got[None][0] > 0.5 and got[5][0] < 0.5
    assert toxicity.score_documents(data.limit(0), model).count() == 0


def test_long_harmless_texts_stay_clean(spark):
    train = made_up_labels()
    model = toxicity.fit(pa.array([t for t, _ in train]), np.array([y for _, y in train]))
    rows = [(1, "unseen words. "), (2, "unseen words. " * 60_000), (3, "unseen words. " * 60_000 + "blarg snurf.")]
    data = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.score_documents(data, model).collect()}
    assert 0 < got[1] == got[2] < 0.01 and got[3] > 0.5


def test_toxicity_without_labels_says_clean():
    for texts, labels in (([], []), (["a", "b"], [0, 0]), ([None, "."], [1, 0])):
        model = toxicity.fit(pa.array(texts, pa.string()), np.array(labels, int))
        assert model.bias == -20.0 and not model.weights.any()


def prose(kind, pick):
    """Made-up prose of three alphabets' habits."""
    stems = {"aa": ["thor", "wing", "the", "shall"], "bb": ["schön", "über", "ach", "keit"], "cc": ["ción", "ña", "llo", "que"]}[kind]
    return " ".join("".join(pick.choices(stems, k=pick.randrange(1, 4))) for _ in range(pick.randrange(3, 120)))


def test_languages_of_held_out_and_odd_texts(spark):
    pick = random.Random(4)
    kinds = ["aa", "bb", "cc"] * 100
    net = language.fit(pa.array([prose(k, pick) for k in kinds]), kinds)
    held = [(i, prose(k, pick), k) for i, k in enumerate(["aa", "bb", "cc"] * 40)]
    odd = [(900, None, ""), (901, "", ""), (902, "12 + 34!", ""), (903, "—…", ""), (904, "the " * 60_000, "")]
    data = spark.createDataFrame(held + odd, "doc_id long, text string, lang_pred string")
    got = {r.doc_id: r for r in language.predict_languages(data, net).collect()}
    assert sum(got[i].lang_pred == k for i, _, k in held) >= 0.97 * len(held)
    assert [(got[i].lang_pred, got[i].score) for i in (900, 901, 902, 903)] == [("und", 0.0)] * 4
    assert got[904].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in got.values())


def test_table_lookup_equals_the_trained_convolution():
    pick = random.Random(5)
    kinds = ["aa", "bb"] * 20
    texts = pa.array([prose(k, pick) for k in kinds])
    net = language.fit(texts, kinds, passes=1)
    rows = np.random.default_rng(0).integers(0, 256, (50, language.WINDOW_BYTES)).astype(np.uint8)
    best, _, _ = language._pooled(net, rows)
    direct = language._softmax(np.maximum(best, 0) @ net.output + net.output_bias)
    assert np.allclose(direct, language.probabilities(net, rows), atol=1e-4)
