"""Ranked word search against scores of all documents, with ties, repeats and several shards."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from epipanel.llm import lexical_search

DOCS = "doc_id long, text string, length int, terms string, score int"
ITEMS = "item_id long, text string, doc_id int, rank string"


def plain(docs, items, wanted=20):
    def counted(text):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))

    held = [(i, counted(text)) for i, text, *_ in docs]
    held = [(i, c, c.total()) for i, c in held if c]
    number, length = len(held), sum(n for *_, n in held)
    df = Counter(term for _, c, _ in held for term in c)
    for item, text, *_ in items:
        scores = []
        for doc, c, n in held:
            m = 75 + 25 * n * number // length
            parts = ((r, c[t], df[t]) for t, r in counted(text).items() if c[t])
            score = sum(r * math.floor(1000 * math.log((2 * number + 2) / (2 * d + 1))) * (10**9 * tf // (1000 * tf + 12 * m)) for r, tf, d in parts)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:wanted], 1))


@pytest.mark.parametrize(("shard", "room", "wanted"), [(1 << 20, 1 << 20, 20), (300, 2000, 3)])
def test_ranks_equal_full_scores(spark, monkeypatch, shard, room, wanted):
    # Made-up words with a few frequent and many rare ones.
    monkeypatch.setattr(lexical_search, "SHARD_TERMS", shard)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", room)
    rng = np.random.default_rng(4)

    def text(n):
        return " ".join(f"{'W' if k % 2 else 'é'}{k}" for k in np.minimum(rng.zipf(1.3, n), 400))

    docs = [(i, text(rng.integers(1, 80)), 0, "", 0) for i in range(500)]
    docs += [(600 + i, docs[7][1], 0, "", 0) for i in range(60)]  # copies tie
    docs += [(700, None, None, None, None), (701, "", 0, "", 0), (702, "?! --", 0, "", 0), (None, text(9), 0, "", 0), (703, text(20_000), 0, "", 0)]
    items = [(i, text(30), 0, "") for i in range(20)] + [(30, docs[7][1], 0, ""), (31, None, None, None), (32, "absent!", 0, ""), (None, "w1 W1 w3", 0, "")]
    got = lexical_search.search(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS), wanted)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, plain(docs, items, wanted)))


def test_nothing_to_search(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert lexical_search.search(docs, items).collect() == []
    assert lexical_search.search(docs, spark.createDataFrame([(1, "a", 0, "")], ITEMS)).collect() == []
    assert lexical_search.search(spark.createDataFrame([(1, "a", 0, "", 0)], DOCS), items).collect() == []
