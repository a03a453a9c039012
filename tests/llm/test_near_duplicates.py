"""Near duplicates, components and repeated passages against brute force on small rows."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from larder.llm import near_duplicates as near
from larder.llm.components import connected_components
from larder.llm.near_duplicates import drop_near_duplicates, near_duplicates
from larder.llm.sentence_dedup import cut_repeated_passages, remove_repeated_runs

SCHEMA = "doc_id long, text string, n_shingles string"


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n, 0) + 1)} if words else set()


def expected(rows, n):
    sets = {i: shingles(t, n) for i, t in rows}
    low = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * both >= 80 * len(sets[a] | sets[b]) and low[a] < low[b]:
                    low[b], changed = low[a], True
    return {(i, len(s), low[i], low[i] == i) for i, s in sets.items()}


def near_copies(seed=3):
    """Made-up texts: groups of near copies in which only some pairs are alike enough, copies, and odd rows."""
    pick = random.Random(seed)
    rows, at = [], 0
    for _ in range(6):
        base = [f"w{pick.randrange(5000)}" for _ in range(pick.choice([40, 90, 300]))]
        for _ in range(12):
            words = list(base)
            for _ in range(pick.randrange(1 + len(base) // 14)):
                words[pick.randrange(len(words))] = f"x{pick.randrange(9999)}"
            rows.append((at, " ".join(words)))
            at += 1
    rows += [(500, None), (501, ""), (502, " \n"), (503, "One"), (504, "one"), (505, "one two"), (506, "ONE  two"), (507, "de " * 5000)]
    return rows


def test_components_equal_brute_force(spark):
    rows = near_copies()
    data = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)
    got = {tuple(r) for r in near_duplicates(data, shingle_words=2).collect()}
    assert got == expected(rows, 2)


def test_copies_just_below_the_threshold_are_not_paired_with_each_other(spark, monkeypatch):
    """Made-up texts: copies of one text, each edited in places of its own, so that no two are alike enough."""
    pick = random.Random(5)
    base, rows = [f"w{i}" for i in range(600)], []
    for i in range(40):
        words = list(base)
        for at in pick.sample(range(0, 600, 3), 20):
            words[at] = f"x{i}-{at}"
        rows.append((i, " ".join(words)))
    compared, confirm = [], near._confirmed
    monkeypatch.setattr(near, "_confirmed", lambda pairs, *args: (compared.append(pairs.count()), confirm(pairs, *args))[1])
    data = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)
    assert {tuple(r) for r in near.near_duplicates(data, shingle_words=2).collect()} == expected(rows, 2)
    assert compared[-1] < len(rows) * (len(rows) - 1) // 4


def test_rows_without_id_and_repeated_rows(spark):
    text = "a b c d e f g h"
    data = spark.createDataFrame([(None, text, ""), (4, text, ""), (4, text, ""), (9, text, "")], SCHEMA)
    got = sorted((tuple(r) for r in near_duplicates(data).collect()), key=str)
    assert got == sorted([(None, 4, None, True), (4, 4, 4, True), (4, 4, 4, True), (9, 4, 4, False)], key=str)
    assert [r.doc_id for r in drop_near_duplicates(spark, data, "").orderBy("doc_id").collect()] == [None, 4, 4]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).count() == 0
    assert remove_repeated_runs(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select((F.col("id") * 7 % 1009).alias("a"), ((F.col("id") + 1) * 7 % 1009).alias("b"))
    links = links.union(spark.createDataFrame([(5000, 5000), (6000, None), (3001, 3000), (3000, 3001)], "a long, b long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    chain = [i * 7 % 1009 for i in range(201)]
    assert got == {n: min(chain) for n in chain if n != min(chain)} | {3001: 3000}


def sentences(tag, n):
    return " ".join(f"{tag}{i} is sentence number {i} here." for i in range(n))


def test_repeated_passages_are_cut_but_at_their_first_place(spark):
    shared = sentences("shared", 8)
    rows = [
        (1, f"{sentences('a', 4)} {shared} {sentences('b', 3)}"),
        (2, f"{sentences('c', 2)} {shared}\n{sentences('d', 2)}"),
        (3, sentences("e", 9)),
        (4, None), (5, ""), (6, "Yes. No. Yes."), (7, "Yes. No. Yes."),
        (8, sentences("f", 3) + " " + sentences("f", 3)),
        (9, sentences("e", 9)),
    ]
    got = {r.doc_id: r for r in remove_repeated_runs(spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)).collect()}
    texts = dict(rows)
    assert all(got[i].text == texts[i] for i in (1, 3, 4, 5, 6, 7))
    assert got[2].text == f"{sentences('c', 2)} {sentences('d', 2)}"
    assert (got[2].n_sentences, got[2].n_removed) == (12, 8)
    assert got[8].text.strip() == sentences("f", 3)
    assert got[9].text == "" and got[9].n_removed == 9


def plain_words(seed, n):
    """Made-up words without punctuation."""
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(10**6)}" for _ in range(n))


def test_passages_without_punctuation_are_cut_wherever_they_start(spark):
    passages = [plain_words(i, 51 + 7 * i) for i in range(30)]
    short = plain_words("short", 43)
    rows = [(i, f"{plain_words(f'a{i}', i)} {p} {plain_words(f'b{i}', 40)}") for i, p in enumerate(passages)]
    rows += [(100 + i, f"{plain_words(f'c{i}', 60)} {p} {plain_words(f'd{i}', i)}") for i, p in enumerate(passages)]
    rows += [(200, passages[9]), (300, short), (301, short), (400, plain_words("e", 80)), (401, plain_words("e", 80)), (500, "de la " * 900)]
    texts = dict(rows)
    data = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)
    got = {r.doc_id: r for r in remove_repeated_runs(data).collect()}
    assert all(got[i].text == texts[i] for i in [*range(30), 300, 301, 400])
    for i, passage in enumerate(passages):
        left = got[100 + i].text.split()
        own = [w for w in texts[100 + i].split() if w not in set(passage.split())]
        assert [w for w in left if w in set(own)] == own
        assert len(left) - len(own) <= 14
    assert len(got[200].text.split()) <= 14
    assert (got[401].text, got[401].n_sentences, got[401].n_removed) == ("", 1, 1)
    assert got[500].text.split() == ["de", "la"]


def test_documents_that_only_repeat_go(spark):
    data = spark.createDataFrame([(1, sentences("e", 9), "x"), (2, sentences("e", 9), "x"), (3, None, "x")], SCHEMA)
    assert sorted(r.doc_id for r in cut_repeated_passages(spark, data, "").collect()) == [1, 3]


def test_one_common_line_leaves_texts_alone(spark):
    """A line that many texts share is no passage, however many commas it has."""
    line = "By using this site, you agree to our terms, our rules, and our use of cookies, now and later."
    data = spark.createDataFrame([(i, f"{sentences(f's{i}', 4)}\n{line}\n{sentences(f't{i}', 4)}", "x") for i in range(20)], SCHEMA)
    assert {r.text for r in remove_repeated_runs(data).collect()} == {r.text for r in data.collect()}
