"""Near copies against all pairs compared one by one, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from epipanel.llm import near_dedup

SCHEMA = "doc_id long, text string"


def made_up_texts() -> list[str | None]:
    """Groups of copies with a few changed words each, texts that share half of their words, and odd ones."""
    rng = random.Random(3)

    def prose(n: int) -> list[str]:
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    texts: list[str | None] = [None, "", " \t", "one", "ONE", "one two"]
    for size, length in ((90, 200), (12, 60), (5, 1500), (3, 20)):
        base = prose(length)
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randrange(1 + length // 25)):
                copy[rng.randrange(length)] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    shared = prose(150)
    texts += [" ".join(shared + prose(60)) for _ in range(60)]
    texts += [" ".join(prose(80)) for _ in range(60)]
    rng.shuffle(texts)
    return texts


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^ \t-\r]+", (text or "").lower())
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def plain_components(texts: list[str | None], width: int, percent: int) -> list[int]:
    sets = [shingles(t, width) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("block, shingle_limit", [(1024, 1_000_000), (16, 1_000_000), (1024, 4_000)])
def test_components_equal_all_pairs(spark, monkeypatch, block, shingle_limit):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", shingle_limit)
    texts = made_up_texts()
    got = {r.doc_id: r for r in near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), SCHEMA), words=4).collect()}
    want = plain_components(texts, 4, 80)
    assert [got[i].component_id for i in range(len(texts))] == want
    assert [got[i].n_shingles for i in range(len(texts))] == [len(shingles(t, 4)) for t in texts]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_a_repeated_id_links_through_any_of_its_texts(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(60)) for name in ("a", "b", "c"))
    rows = [(1, one), (2, one + " more"), (2, two), (3, two + " more"), (4, three)]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (2, 1), (2, 1), (3, 1), (4, 4)]


def test_collisions_equal_plain_counts():
    rng = np.random.default_rng(5)
    signature = rng.integers(0, 3, (200, 32), np.int32)
    signature[50:90] = signature[50]
    signature[50:90, :7] = rng.integers(0, 9, (40, 7))
    for matches in (1, 12, 16, 32):
        found = near_dedup.Collisions(signature, matches)
        for i in range(len(signature)):
            want = np.flatnonzero((signature == signature[i]).sum(1) >= matches)
            assert found.partners(i).tolist() == want.tolist()
            assert found.possible[i] or len(want) == 1
