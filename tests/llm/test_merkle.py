"""The manifest's digests and proofs against a plain tree over all rows at once."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from epipanel.llm import merkle


def joined(nodes):
    return sha256("".join(nodes).encode()).hexdigest()


def plain_tree(leaves, arity):
    """The top node, and for every leaf its siblings from the bottom up."""
    nodes, under, siblings = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        parents, below = [], []
        for i in range(0, len(nodes), arity):
            run = nodes[i : i + arity]
            for j in range(len(run)):
                for leaf in under[i + j]:
                    siblings[leaf] += run[:j] + run[j + 1 :]
            parents.append(joined(run))
            below.append(sum(under[i : i + arity], []))
        nodes, under = parents, below
    return nodes[0], siblings


@pytest.mark.parametrize(("arity", "levels"), [(2, 12), (2, 2), (3, 1)])
def test_manifest_equals_a_plain_tree(spark, small_partitions, monkeypatch, arity, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    rows = [(i, "en" if i % 3 else "fr", f"text {i}") for i in range(41)]
    rows += [(100, None, "é"), (None, "en", ""), (7, "en", None), (7, "en", None), (101, "de", "lone")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("leaf", F.lit("extra"))
    changed = F.when(F.col("doc_id") % 5 == 0, merkle.digest("doc_id", "lang", F.lit("changed")))
    got = merkle.manifest(docs, merkle.digest("doc_id", "lang", "text"), "lang", "doc_id", changed, arity).collect()

    def field(x):
        return "-" if x is None else f"{len(str(x).encode())}:{x}"

    trees = {}
    for lang in (None, "de", "en", "fr"):
        leaves = [(r[0], joined(map(field, r))) for r in rows if r[1] == lang]
        leaves.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees[lang] = leaves, *plain_tree([leaf for _, leaf in leaves], arity)
    root, beyond = plain_tree([top for _, top, _ in trees.values()], arity)
    want = []
    for (leaves, top, siblings), others in zip(trees.values(), beyond, strict=True):
        want += [(key, leaf, top, root, joined(near + others)) for (key, leaf), near in zip(leaves, siblings, strict=True)]
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:5]) for r in got)
    for r in got:
        assert r.verified == (r.folded_root == r.root) == (r.doc_id is None or r.doc_id % 5 != 0)


def test_many_groups_grow_into_the_root_as_rows_do(spark, small_partitions, monkeypatch):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", 1)
    docs = spark.createDataFrame([(i, f"{i:02}") for i in range(11)], "doc_id long, lang string")
    got = merkle.manifest(docs, merkle.digest("doc_id"), "lang", "doc_id").orderBy("doc_id").collect()
    root, siblings = plain_tree([joined([f"{len(str(i))}:{i}"]) for i in range(11)], 2)
    assert [(r.leaf == r.subroot, r.root, r.proof_sha256, r.verified) for r in got] == [(True, root, joined(s), True) for s in siblings]


def test_root_of_one_group_is_its_subroot(spark):
    docs = spark.createDataFrame([(i, None) for i in range(3)], "doc_id long, lang string")
    got = merkle.manifest(docs, merkle.digest("doc_id"), "lang", "doc_id").collect()
    assert len(got) == 3 and all(r.root == r.subroot == r.folded_root for r in got)


def test_manifest_of_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string")
    assert merkle.manifest(docs, merkle.digest("doc_id"), "lang", "doc_id").collect() == []
