"""Tokens, pieces, packing and copies against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
import string
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from epipanel.llm import bpe, exact_dedup, near_dedup, packing, piece_counts

SCHEMA = "doc_id long, text string, node string, length int, first string"
BASE = " ".join(f"word{i}" for i in range(60))
ROWS = [
    (1, "Hello  WORLD, it's 2024!\n\n é日本 😀<|endoftext|> ok'll", "x", 1, None),
    (2, None, None, None, None),
    (3, "", "y", 2, "z"),
    (4, "  \t\n ", "y", 2, "z"),
    (5, BASE, "", 0, ""),
    (6, BASE.upper(), "", 0, ""),
    (7, BASE + " extra", "", 0, ""),
    (8, "aaaaaaaaa " * 3000, "", 0, ""),
    (9, "one two", None, 0, ""),
    (10, "ONE two", None, 0, ""),
    (11, BASE + " extra", "", 0, ""),
    (None, "one two three", None, None, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_codec_equals_the_tokenizer(docs, name):
    own = Tokenizer.from_file(vocabulary(name))
    got = {r.doc_id: r for r in bpe.encode_documents(docs, vocabulary(name), decode=True).collect()}
    for doc_id, text, *_ in ROWS:
        ids = own.encode(text or "", add_special_tokens=False).ids
        assert got[doc_id].ids == ids
        assert got[doc_id].decoded == own.decode(ids, skip_special_tokens=False)


def test_packing_fills_sequences_without_gaps(docs):
    rows = packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"), capacity=64).collect()
    own = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    texts = {r[0]: r[1] or "" for r in ROWS}
    whole, places = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (str(r.doc_id), r.piece)):
        whole[r.doc_id] += r.ids
        places[r.sequence_id].append((r.offset, r.length))
    assert dict(whole) == {i: own.encode(t, add_special_tokens=False).ids + [2] for i, t in texts.items()}
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64


def test_packing_plan_places_every_piece_once():
    counts = {1024: 5, 700: 3, 512: 4, 400: 7, 324: 9, 100: 50, 1: 33}
    plan = packing.plan_packing(counts, 1024)
    placed, filled = defaultdict(int), defaultdict(int)
    for length, first, count, sequence, _ in plan.moves:
        assert first == placed[length]
        placed[length] += count
        for s in range(sequence, sequence + count):
            filled[s] += length
    assert dict(placed) == counts and max(filled.values()) <= 1024 and len(filled) == plan.sequences


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(none, vocabulary("byte_bpe_50k.json")).count() == 0
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert near_dedup.near_duplicates(none).count() == 0


def test_exact_copies(docs):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    groups = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        groups[(text or "").translate(lower)].append(doc_id)
    want = set()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want |= {(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()} == want
    assert {r.doc_id for r in exact_dedup.without_duplicates(docs).collect()} == {1, 3, 4, 6, 8, 10, 11, None}


def test_near_copies(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs, words=4).collect()}
    assert [got[i][1] for i in range(1, 12)] == [1, 2, 3, 4, 5, 5, 5, 8, 9, 9, 5]
    assert [got[i][0] for i in (2, 3, 4, 5, 7, 8, 9)] == [0, 0, 0, 57, 58, 1, 1]
    assert got[None] == (1, None, True)


def test_pieces_are_the_greedy_longest():
    first, later = [b"un", b"a", b"aff"], [b"aff", b"able", b"a", b"ab", b"c"]
    own = piece_counts.PieceCounter(first, later)

    def plain(word: bytes) -> int:
        pieces, n = first, 0
        while word:
            best = max((p for p in pieces if word.startswith(p)), key=len, default=None)
            if best is None:
                return 1
            word, pieces, n = word[len(best) :], later, n + 1
        return n

    import numpy as np

    texts = [b"unaffable", b"unaffabl", b"a", b"aaab", b"xyz", b"affcabab", b"unab", b"un"]
    flat = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    assert own.count(flat, ends - [len(t) for t in texts], ends).tolist() == [plain(t) for t in texts]


def test_piece_counts_of_documents(docs):
    got = {r.doc_id: r for r in piece_counts.count_pieces(docs, vocabulary("byte_bpe_50k.json")).collect()}
    assert (got[2].n_words, got[4].n_pieces, got[8].n_words) == (0, 0, 3000)
    assert all(r.n_pieces >= r.n_words == len(re.findall(r"[^ \t\n]+", dict((x[0], x[1] or "") for x in ROWS)[i])) for i, r in got.items())
