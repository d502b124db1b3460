"""Flat-array views of text columns, shared by the operators that work on whole batches.

A batch of documents becomes one long array of bytes or code points plus the
position where each document starts. Work on words, shingles or tokens is then
a handful of NumPy passes over that array instead of a Python loop per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled in one NumPy pass. Temporary arrays take about 50 bytes a character.
CHUNK_BYTES = 1 << 18

# An odd multiplier for polynomial hashes modulo 2**64, and its inverse.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a slice holds about ``limit`` bytes, or list elements, of ``column``, one row at least."""
    for batch in batches:
        values = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        sizes = np.asarray(pc.fill_null(length(values), 0), np.int64)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        pa.default_memory_pool().release_unused()


def strings(column: pa.Array) -> list[str]:
    """The texts of a column; null counts as empty."""
    return [x or "" for x in column.to_pylist()]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts one after the other, and the offsets of each text in them."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and len(column) else np.zeros(0, np.uint8)
    return flat, at - at[0]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts one after the other, and the offsets of each text in them."""
    flat = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return flat, offsets_of(np.fromiter(map(len, texts), np.int64, len(texts)))


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Start of each stretch and the end of the last, from their lengths."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def stretches(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``start .. start + length - 1`` of every stretch, one after the other."""
    total = offsets_of(lengths)
    return np.arange(total[-1], dtype=np.int64) + np.repeat(starts - total[:-1], lengths)


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n`` at least, by doubling."""
    table = _powers[base]
    while len(table) < n:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
    _powers[base] = table
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (an invertible multiply-and-shift finaliser)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hasher(flat: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives 64-bit hashes of spans ``flat[start:end]``.

    Equal spans have equal hashes wherever they stand.
    """
    n = len(flat)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((flat.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, n)[:n], out=sums[1:])
    inverse = _power_table(_INVERSE, n + 1)
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def span_hashes(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans ``flat[start:end]``."""
    return span_hasher(flat)(starts, ends)


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def lower_ascii(flat: np.ndarray) -> np.ndarray:
    """Bytes with A-Z lower-cased and all others kept."""
    return _LOWER[flat]


def words(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space: their starts, their ends, and the offsets of each document in them."""
    n = len(flat)
    inside = np.zeros(n + 1, bool)
    np.logical_not(_BLANK[flat], out=inside[:n])
    first = inside[:n].copy()
    first[1:] &= ~inside[: n - 1] if n else first[1:]
    cut = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[cut] |= inside[cut]  # a document's first word never continues the one before
    starts = np.flatnonzero(first)
    last = inside[:n] & ~inside[1:]
    last[cut[1:] - 1] |= inside[cut[1:] - 1]
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)
