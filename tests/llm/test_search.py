"""Ranked search against scoring every document, on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from larder.llm import search


def ranked(documents, queries, best):
    """(item_id, rank, doc_id, score) from the definition of a score."""
    terms = [(i, Counter(re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))) for i, t in documents]
    terms = [(i, c) for i, c in terms if c]
    n, total = len(terms), sum(sum(c.values()) for _, c in terms)
    df = Counter(t for _, c in terms for t in c)
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    out = []
    for item, words in asked.items():
        found = []
        for i, c in terms:
            m = 50 + 50 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in words if c[w])
            if score > 0:
                found.append((-score, i is not None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(found, key=lambda f: f[:2] + (f[2] or 0,))[:best], 1)]
    return out


@pytest.mark.parametrize("segment, query_bytes, best", [(1 << 20, 1 << 20, 5), (300, 1 << 20, 5), (300, 60, 3), (50, 1 << 20, 1000)])
def test_search_equals_scoring_every_document(spark, segment, query_bytes, best):
    pick = random.Random(segment + best)
    words = [f"w{int(pick.paretovariate(0.6)) % 90}" for _ in range(600)] + ["É", "é", "漢字", "The", "the"]
    documents = [(i, " ".join(pick.choices(words, k=pick.choice([1, 5, 40, 200])))) for i in range(150)]
    documents += [(200 + i, documents[3][1]) for i in range(9)] + [(7, documents[7][1]), (300, None), (301, ""), (302, "-- !"), (None, "w1 w2 the")]
    queries = [(i, " ".join(pick.choices(words, k=12))) for i in range(12)] + [(3, "w1, W2; w3"), (50, None), (51, "..."), (52, "unheard"), (None, "the w5")]
    data = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, n_words int").repartition(3)
    index = search.saved(search.build_index(data, segment), "index")
    found = search.search(index, spark.createDataFrame(queries, "item_id long, text string"), best, query_bytes)
    assert Counter(map(tuple, found.collect())) == Counter(ranked(documents, queries, best))


def test_nothing_to_search(spark):
    schema = "doc_id long, text string"
    index = search.saved(search.build_index(spark.createDataFrame([], schema)), "index")
    queries = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.search(index, queries).collect() == []
    index = search.saved(search.build_index(spark.createDataFrame([(1, "a b")], schema)), "index")
    assert search.search(index, queries.limit(0)).collect() == []
    assert [r.doc_id for r in search.search(index, queries).collect()] == [1]


def test_tasks_get_few_segments_of_a_large_file(spark):
    documents = spark.range(400).selectExpr("id AS doc_id", "concat('a', id, ' b', id, ' c') AS text").repartition(40)
    index = search.saved(search.build_index(documents).coalesce(1), "index", search.SEGMENT_FILES)
    segments = index.count()
    sizes = [r["count"] for r in search.dealt_segments(index, segments).groupBy(F.spark_partition_id()).count().collect()]
    assert segments == sum(sizes) == 40 and max(sizes) <= 4 * search.TASK_SEGMENTS
