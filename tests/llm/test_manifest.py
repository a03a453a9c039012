"""The manifest against plain hashing, on small made-up documents."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from larder.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, place string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def root_and_proofs(nodes):
    """Top of a tree and each node's siblings, level by level, as (before, after)."""
    at, proofs, level = list(range(len(nodes))), [[] for _ in nodes], list(nodes)
    while len(level) > 1:
        for i, place in enumerate(at):
            run = level[place - place % 3 : place - place % 3 + 3]
            proofs[i].append(("".join(run[: place % 3]), "".join(run[place % 3 + 1 :])))
            at[i] = place // 3
        level = [digest(*level[i : i + 3]) for i in range(0, len(level), 3)]
    return level[0], proofs


def expected(rows):
    """(doc_id, leaf, subroot, root, proof) of rows with unique ids."""
    by_source = {}
    for r in sorted(rows):
        by_source.setdefault(r[1], []).append(r)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: root_and_proofs([leaf_of(*r[:5]) for r in by_source[s]]) for s in names}
    root, above = root_and_proofs([trees[s][0] for s in names])
    return {(r[0], leaf_of(*r[:5]), trees[s][0], root, tuple(trees[s][1][i] + above[k]))
            for k, s in enumerate(names) for i, r in enumerate(by_source[s])}


@pytest.mark.parametrize("spread", [1, 7, 10**13])
def test_manifest_equals_plain_hashing(spark, monkeypatch, spread):
    monkeypatch.setattr(manifest, "LEVELS", 2)
    monkeypatch.setattr(manifest, "SLOTS", 9)
    pick = random.Random(spread)
    sources = [None, "", "é", "z", "big"]
    rows = [(i * spread - 50, pick.choice(sources + ["big"] * 5), None if i % 9 == 0 else "en", i, None if i % 11 == 0 else f"té\nxt {i}", None, "x")
            for i in range(130)]
    rows += [(9_000_000_000_000_000_000, "alone", None, None, "", None, None)]
    found = manifest.build_manifest(spark.createDataFrame(pick.sample(rows, len(rows)), SCHEMA)).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.leaf, r.subroot, r.root, tuple((s.before, s.after) for s in r.proof)) for r in found} == expected(rows)


def test_changed_documents_do_not_verify(spark):
    rows = [(i, "abc"[i % 3], "en", 5, f"line {i}\n", f"line {i}\n" if i % 4 else f"line {i}", None) for i in range(40)]
    rows += [(40, "a", None, None, None, None, None)]
    found = {r.doc_id: r for r in manifest.check_received(spark.createDataFrame(rows, SCHEMA)).collect()}
    for doc_id, r in found.items():
        assert r.verified == (doc_id % 4 != 0 or doc_id == 40) == (r.folded_root == r.root)
        assert len(r.proof_sha256) == 64


def test_repeated_rows_and_missing_ids_keep_leaves_of_their_own(spark):
    rows = [(1, "a", "en", 1, "x", "x", None)] * 3 + [(1, "a", "en", 1, "y", "y", None), (2, "a", "en", 1, "x", "x", None)]
    rows += [(None, "a", "en", 1, "x", "x", None)] * 2 + [(0, "a", "en", 1, "x", "x", None), (None, None, None, None, None, None, None)]
    data = spark.createDataFrame(rows, SCHEMA)
    found = manifest.check_received(data).collect()
    assert len(found) == len(rows) and all(r.verified for r in found)
    assert len({r.root for r in found}) == 1
    proofs = manifest.build_manifest(data).where("doc_id = 1").select(F.to_json("proof").alias("p")).distinct()
    assert proofs.count() == 4
    assert manifest.check_received(data.limit(0)).collect() == []
