"""Exact inner-product search against all products, with ties, odd vectors and small blocks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from epipanel.llm import pivot_search

SCHEMA = "vec_id long, embedding array<double>, score string, rank string, ring int"


def plain(rows, asked, scale=256):
    whole = {i: [int(np.floor(scale * v)) for v in x] for i, x, *_ in rows}
    for i in filter(asked, whole):
        scores = [(-sum(a * b for a, b in zip(whole[i], x)), j) for j, x in whole.items() if j != i]
        yield from ((i, rank, j, -score) for rank, (score, j) in enumerate(sorted(scores)[:5], 1))


@pytest.mark.parametrize(("room", "block", "size"), [(1 << 20, 16_384, 1), (500, 50, 1), (500, 50, 1e5)])
def test_products_equal_a_full_search(spark, monkeypatch, room, block, size):
    monkeypatch.setattr(pivot_search, "_ROOM", room)
    monkeypatch.setattr(pivot_search, "VECTOR_BLOCK", block)
    monkeypatch.setattr(pivot_search, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 6)) * 3
    x = centres[rng.integers(12, size=400)] + rng.normal(size=(400, 6)) * 0.1
    x[100:220] = x[100]  # a third are copies of one vector
    rows = [(int(i) - 20, (v * size).tolist(), "", "", 0) for i, v in enumerate(x)]
    rows += [(900, [], None, None, None), (910, [0.0] * 6, None, None, None), (920, [1.0, 2.0], None, None, None)]
    odd = [(None, [1.0] * 6, "", "", 0), (930, None, "", "", 0), (940, [float("nan")] * 6, "", "", 0), (950, [None] * 6, "", "", 0), (960, [float("inf")] * 6, "", "", 0)]
    got = pivot_search.largest_products(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 10 == 0, sample=60, pivots=8, rings=4)
    assert sorted(map(tuple, got.collect())) == sorted(plain(rows, lambda i: i % 10 == 0))


def test_few_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert pivot_search.largest_products(none, F.lit(True)).collect() == []
    two = spark.createDataFrame([(1, [1.0], "", "", 0), (1, [0.5], "", "", 0), (2, [-1.0], "", "", 0)], SCHEMA)
    got = pivot_search.largest_products(two, F.lit(True)).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2, -32768), (2, 1, 1, -32768)]
