"""Number of greedy longest-match word pieces of whole texts, without making the pieces.

The vocabulary becomes a trie. Where a word leaves the trie, the node's failure
link leads to the node for what remains after the longest pieces so far, and the
number of pieces popped on the way is stored with it. A word is thus counted in
one pass over its bytes, however long it is. All distinct words of a batch take
their steps together.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from epipanel.llm.bpe import byte_letters
from epipanel.llm.texts import chunks, span_hashes, utf8, words


class PieceCounter:
    """Counts pieces of words given the pieces that may start a word and those that may continue it."""

    def __init__(self, first: Iterable[bytes], later: Iterable[bytes]):
        # Nodes 0 and 1 are the roots of the pieces that start and that continue a word.
        steps: list[dict[int, int]] = [{}, {}]
        whole = [False, False]
        for root, pieces in enumerate((first, later)):
            for piece in pieces:
                node = root
                for byte in piece:
                    if byte not in steps[node]:
                        steps[node][byte] = len(steps)
                        steps.append({})
                        whole.append(False)
                    node = steps[node][byte]
                whole[node] |= bool(piece)
        fail, popped = [-1] * len(steps), [0] * len(steps)
        level = [0, 1]
        while level:
            below = []
            for node in level:
                for byte, child in steps[node].items():
                    below.append(child)
                    if whole[child]:
                        fail[child], popped[child] = 1, 1
                        continue
                    link, count = fail[node], popped[node]
                    while link >= 0 and byte not in steps[link]:
                        link, count = fail[link], count + popped[link]
                    if link >= 0:
                        fail[child], popped[child] = steps[link][byte], count
            level = below
        self._fail, self._popped = np.array(fail), np.array(popped)
        edges = np.array([(node * 256 + byte, to) for node, out in enumerate(steps) for byte, to in out.items()]).reshape(-1, 2)
        edges = edges[np.argsort(edges[:, 0])]
        self._keys, self._to = np.append(edges[:, 0], -1), np.append(edges[:, 1], -1)

    def count(self, flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of each word ``flat[start:end]``; a word that pieces can't make up counts as one."""
        out = np.zeros(len(starts), np.int64)
        word = np.flatnonzero(ends > starts)
        node, at = np.zeros(len(word), np.int64), starts[word].copy()
        while len(word):
            inside = at < ends[word]
            key = node * 256 + flat[np.minimum(at, ends[word] - 1)]
            edge = np.searchsorted(self._keys[:-1], key)
            moves = inside & (self._keys[edge] == key)
            done = ~inside & (node == 1)
            lost = ~moves & ~done & (self._fail[node] < 0)
            out[word] += np.where(moves | done | lost, 0, self._popped[node])
            out[word[lost]] = 1
            node = np.where(moves, self._to[edge], self._fail[node])
            at += moves
            left = ~(done | lost)
            word, node, at = word[left], node[left], at[left]
        return out


@cache
def counter(path: str) -> PieceCounter:
    """Pieces from a byte-level vocabulary file whose tokens mark a leading space.

    Marked tokens start words, the others continue them; single bytes do both, so
    every word can be made up.
    """
    with open(path, encoding="utf-8") as f:
        tokens = json.load(f)["model"]["vocab"]
    of = {c: b for b, c in enumerate(byte_letters())}
    pieces = [bytes(of[c] for c in t) for t in tokens]
    single = [bytes([b]) for b in range(256)]
    return PieceCounter([p[1:] for p in pieces if p[:1] == b" " and p[1:]] + single, [p for p in pieces if p[:1] != b" "] + single)


def count_pieces(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_words`` (between white space) and ``n_pieces`` of every whole text.

    Reads ``doc_id`` and ``text`` and ignores other columns; returns a row per
    input row. A null, empty or blank text has 0 of both.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(vocabulary)
        for part in chunks(batches):
            flat, offsets = utf8(part.column("text"))
            starts, ends, documents = words(flat, offsets)
            _, first, back = np.unique(span_hashes(flat, starts, ends), return_index=True, return_inverse=True)
            total = np.append(0, np.cumsum(own.count(flat, starts[first], ends[first])[back]))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(documents)), pa.array(np.diff(total[documents]))], ["doc_id", "n_words", "n_pieces"])

    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_pieces long")
