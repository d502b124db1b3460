"""Byte-pair encoding of whole batches of words at once.

A ``Codec`` reads a public tokenizer's vocabulary file and gives the same ids as
that tokenizer. Documents are cut into words with array operations; each distinct
word is encoded once and kept in a table, so frequent words cost a table look-up.
New words are encoded together: their symbols lie in one flat array, and in every
round each word merges its lowest-ranked pair, found by binary search among the
sorted pairs of the vocabulary.

Two kinds of vocabulary file are understood, told apart by their content: those
that keep white space as part of a word, and those that drop it, lower-case the
text and mark the end of a word with a suffix.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers, pre_tokenizers

from epipanel.llm.texts import chunks, code_points, offsets_of, span_hashes, stretches, strings

SPACE, LETTER, NUMBER, OTHER = range(4)
_NO_PAIR = np.int64(1 << 40)

# Unicode versions differ in what they class and how they lower-case, so both come from the tokenizers' own library.
_LOWER = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
# Endings that stand as words of their own after an apostrophe.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def character_classes() -> np.ndarray:
    """Class of each code point: white space, letter, number or other."""
    points = np.array([*range(0xD800), *range(0xE000, 0x110000)])  # all but surrogates
    text = "".join(map(chr, points))
    out = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for _, (start, end) in pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(text):
            out[points[start:end]] = kind
    return out


def lower_case(text: str) -> str:
    """Composed and lower-cased text."""
    return text.lower() if text.isascii() else _LOWER.normalize_str(text)


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class Store:
    """A growing array; room doubles, so adding is cheap on average."""

    def __init__(self, kind: type):
        self.data, self.size = np.zeros(1024, kind), 0

    def add(self, values: np.ndarray) -> None:
        end = self.size + len(values)
        if end > len(self.data):
            self.data = np.concatenate([self.data, np.zeros(max(end, 2 * len(self.data)) - len(self.data), self.data.dtype)])
        self.data[self.size : end] = values
        self.size = end


class Codec:
    """Encoder and decoder for one vocabulary file, for use inside a task.

    ``table_bits`` sets the size of the word table (``2 ** table_bits`` slots of
    12 bytes); the table and the store behind it are emptied when they hold half
    as many words.
    """

    def __init__(self, path: str, table_bits: int = 21):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.keeps_space = not self.suffix
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self.tokens = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        letters = byte_letters()
        self._first = np.array([vocab[c] for c in letters], np.int64)
        self._last = np.array([vocab[c + self.suffix] for c in letters], np.int64)
        self._width = np.int64(len(self.tokens))
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] * int(self._width) + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order.astype(np.int64)
        self._made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        if len(np.unique(self._made)) < len(self._made):
            raise ValueError("the vocabulary makes a token by two merges; merging all equal pairs at once would be wrong")
        self._classes = character_classes()
        self._slots = 1 << table_bits
        self._bytes: tuple[np.ndarray, np.ndarray] | None = None
        self._clear()

    def _clear(self) -> None:
        self._seen = np.zeros(self._slots, np.uint64)
        self._word = np.zeros(self._slots, np.int32)
        self._bounds, self._ids = Store(np.int64), Store(np.int32)
        self._bounds.add(np.zeros(1, np.int64))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and the offsets of each text in them."""
        if not self.special or not self._special.search("\x00".join(texts)):
            return self._plain(texts)
        parts, owner, inserted = [], [], []
        for i, text in enumerate(texts):
            at = 0
            for m in self._special.finditer(text):
                parts.append(text[at : m.start()])
                owner.append(i)
                inserted.append((len(parts), self.special[m[0]]))
                at = m.end()
            parts.append(text[at:])
            owner.append(i)
        ids, offsets = self._plain(parts)
        lengths = np.bincount(owner, np.diff(offsets), len(texts)).astype(np.int64)
        lengths += np.bincount([owner[p - 1] for p, _ in inserted], minlength=len(texts))
        ids = np.insert(ids, offsets[[p for p, _ in inserted]], [t for _, t in inserted])
        return ids, offsets_of(lengths)

    def token_bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """What each token adds to a decoded text: bytes of all tokens, and the offsets of each token in them."""
        if self._bytes is None:
            of = {c: b for b, c in enumerate(byte_letters())}
            plain = (lambda t: bytes(of[c] for c in t)) if self.keeps_space else (lambda t: f"{t} ".encode())
            each = [t.encode() if self.keeps_space and t in self.special else plain(t) for t in self.tokens]
            self._bytes = np.frombuffer(b"".join(each), np.uint8), offsets_of(np.array([len(x) for x in each]))
        return self._bytes

    def _plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts that hold no special token."""
        if not self.keeps_space:
            texts = [lower_case(x) for x in texts]
        points, offsets = code_points(texts)
        starts, ends = self._cut(points, offsets)
        documents = np.searchsorted(starts, offsets)
        words = self._look_up(points, starts, ends)
        first = self._bounds.data[words]
        lengths = self._bounds.data[words + 1] - first
        ids = self._ids.data[stretches(first, lengths)]
        return ids, offsets_of(lengths)[documents]

    def _cut(self, points: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the words of all documents."""
        n = len(points)
        if not n:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        kind = self._classes[points]
        opens = np.zeros(n + 1, bool)
        opens[offsets] = True
        start = opens[:n].copy()
        blank = kind == SPACE
        start[1:] |= kind[1:] != kind[:-1]
        if self.keeps_space:
            # The last blank before a word stands apart from those before it; a plain space joins the word.
            before = np.zeros(n, bool)
            before[:-1] = blank[:-1] & ~blank[1:] & ~opens[1:n]
            start |= before
            joined = np.flatnonzero(before & (points == 32)) + 1
            start[joined] = False
        else:
            start |= kind == NUMBER
        marks = np.flatnonzero((points == 39) & start)
        limit = offsets[np.searchsorted(offsets, marks, side="right")] if len(marks) else marks
        for ending in _ENDINGS:
            k = len(ending) + 1
            fits = marks + k <= limit
            for j, c in enumerate(ending, 1):
                fits &= points[np.minimum(marks + j, n - 1)] == ord(c)
            at = marks[fits]
            start[at + 1] = False
            start[(at + k)[at + k < n]] = True
            marks, limit = marks[~fits], limit[~fits]
        starts = np.flatnonzero(start)
        ends = np.append(starts[1:], n)
        if not self.keeps_space:
            kept = ~blank[starts]
            starts, ends = starts[kept], ends[kept]
        return starts, ends

    def _look_up(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Place of each word in the store, after encoding those that are new."""
        if self._bounds.size > self._slots // 2:
            self._clear()
        hashes = span_hashes(points, starts, ends) | np.uint64(1)
        slots = self._slot(hashes, 20)
        found = self._word[slots].astype(np.int64)
        new = np.flatnonzero(self._seen[slots] != hashes)
        second = self._slot(hashes[new], 42)
        found[new] = self._word[second]
        new = new[self._seen[second] != hashes[new]]
        if len(new):
            _, first, back = np.unique(hashes[new], return_index=True, return_inverse=True)
            at = new[first]
            ids, offsets = self._merge(points, starts[at], ends[at])
            place = self._bounds.size - 1 + np.arange(len(at))
            self._bounds.add(offsets[1:] + self._ids.size)
            self._ids.add(ids)
            found[new] = place[back]
            # A word whose first slot is taken goes to its second; of words that share one, the last stays.
            slots = self._slot(hashes[at], 20)
            slots = np.where(self._seen[slots] == 0, slots, self._slot(hashes[at], 42))
            self._word[slots] = place
            self._seen[slots] = hashes[at]
        return found

    def _slot(self, hashes: np.ndarray, shift: int) -> np.ndarray:
        return (hashes >> np.uint64(shift)).astype(np.int64) & (self._slots - 1)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self._width + right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._ranks[at], _NO_PAIR)

    def _merge(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words given as spans of code points: their ids and the offsets of each word."""
        own = points[stretches(starts, ends - starts)]
        data = np.frombuffer(own.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass"), np.uint8)
        wide = 1 + (own >= 0x80).astype(np.int64) + (own >= 0x800) + (own >= 0x10000)
        bounds = offsets_of(wide)[offsets_of(ends - starts)]
        symbols = self._first[data]
        symbols[bounds[1:] - 1] = self._last[data[bounds[1:] - 1]]
        word = np.arange(len(starts))  # the words still open, their first symbols in `begin`
        begin = bounds[:-1]
        last = np.zeros(len(symbols), bool)
        last[bounds[1:] - 1] = True
        rank = np.full(len(symbols), _NO_PAIR)
        inner = np.flatnonzero(~last)
        rank[inner] = self._rank(symbols[inner], symbols[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(word):
            lowest = np.minimum.reduceat(rank, begin)
            sizes = np.diff(np.append(begin, len(symbols)))
            closed = lowest == _NO_PAIR
            if closed.all() or closed.mean() > 0.3:
                done.append((word[closed], sizes[closed], symbols[np.repeat(closed, sizes)]))
                keep = np.repeat(~closed, sizes)
                symbols, rank, last = symbols[keep], rank[keep], last[keep]
                word, lowest, sizes = word[~closed], lowest[~closed], sizes[~closed]
                begin = offsets_of(sizes)[:-1]
                if not len(word):
                    break
            hit = np.flatnonzero((rank == np.repeat(lowest, sizes)) & (rank < _NO_PAIR))
            # In a row of overlapping equal pairs (as in "aaa"), every second one merges.
            fresh = np.ones(len(hit), bool)
            fresh[1:] = hit[1:] != hit[:-1] + 1
            row = np.maximum.accumulate(np.where(fresh, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - row) % 2 == 0]
            symbols[hit] = self._made[rank[hit]]
            last[hit] |= last[hit + 1]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            shift = np.cumsum(keep) - 1
            symbols, rank, last = symbols[keep], rank[keep], last[keep]
            begin = shift[begin]
            at = shift[hit]
            rank[at] = _NO_PAIR
            changed = np.zeros(len(symbols) + 1, bool)
            changed[at] = changed[at - 1] = True
            changed = np.flatnonzero(changed[:-1] & ~last)
            rank[changed] = self._rank(symbols[changed], symbols[changed + 1])
        order = np.concatenate([d[0] for d in done]) if done else np.zeros(0, np.int64)
        sizes = np.concatenate([d[1] for d in done]) if done else np.zeros(0, np.int64)
        flat = np.concatenate([d[2] for d in done]) if done else np.zeros(0, np.int64)
        back = np.argsort(order)
        return flat[stretches(offsets_of(sizes)[:-1][back], sizes[back])], offsets_of(sizes[back])


@cache
def codec(path: str) -> Codec:
    """The codec of a file, kept by the Python worker for its later tasks."""
    return Codec(path)


def _decoded(own: Codec, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Decoded text of every document, from the flat ids of a batch."""
    flat, bounds = own.token_bytes()
    lengths = np.diff(bounds)[ids]
    data = flat[stretches(bounds[ids], lengths)]
    ends = offsets_of(lengths)[offsets]
    if not own.keeps_space:  # the blank after a document's last token goes
        filled = np.flatnonzero(ends[1:] > ends[:-1])
        data = np.delete(data, ends[filled + 1] - 1)
        ends = ends - offsets_of(ends[1:] > ends[:-1])
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data))


def encode_documents(docs: DataFrame, tokenizer: str, decode: bool = False) -> DataFrame:
    """Token ids of every whole text.

    ``docs`` has ``doc_id`` and ``text`` (other columns are ignored); null text
    counts as empty and has no ids. Returns ``doc_id`` and ``ids`` and, on
    request, ``decoded``: the text that the vocabulary's decoder makes of the
    ids. ``tokenizer`` is a vocabulary file that every executor can open.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer)
        for part in chunks(batches):
            ids, offsets = own.encode(strings(part.column("text")))
            columns = {"doc_id": part.column("doc_id"), "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))}
            if decode:
                columns["decoded"] = _decoded(own, ids, offsets).cast(pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>" + ", decoded string" * decode
    return docs.select("doc_id", "text").mapInArrow(encode, schema)
