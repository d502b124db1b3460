"""Word shingles and MinHash signatures of whole batches of texts."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

from epipanel.llm.texts import lower_ascii, mix, offsets_of, span_hashes, utf8, words

_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as sorted 64-bit hashes, with the offsets of each text in them.

    Words are the stretches between ASCII white space, with A-Z lower-cased. A
    text of fewer than ``width`` words has its whole sequence as one shingle, a
    text without words none.
    """
    flat, offsets = utf8(column)
    flat = lower_ascii(flat)
    starts, ends, documents = words(flat, offsets)
    word = span_hashes(flat, starts, ends)
    count = np.diff(documents)
    size = np.maximum(count - width + 1, (count > 0).astype(np.int64))
    document = np.repeat(np.arange(len(count)), size)
    first = documents[:-1][document] + np.arange(len(document)) - np.repeat(offsets_of(size)[:-1], size)
    length = np.minimum(width, count[document])
    shingle = length.astype(np.uint64)
    for k in range(width):
        at = np.minimum(first + k, len(word) - 1)
        shingle = np.where(k < length, mix(shingle * _STEP + word[at]) if len(word) else shingle, shingle)
    bounds = offsets_of(size)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        shingle[a:b].sort()
    fresh = np.ones(len(shingle), bool)
    fresh[1:] = shingle[1:] != shingle[:-1]
    fresh[bounds[:-1][size > 0]] = True
    return shingle[fresh], offsets_of(fresh)[bounds]


def set_digests(shingle: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit digests of each text's shingle set; 0 for an empty set."""
    filled = offsets[:-1] < offsets[1:]
    out = np.zeros((2, len(filled)), np.uint64)
    if filled.any():
        for k, seed in enumerate((_STEP, ~_STEP)):
            out[k, filled] = np.add.reduceat(mix(shingle ^ seed), offsets[:-1][filled])
    return out[0].view(np.int64), out[1].view(np.int64)


@cache
def _multipliers(coordinates: int) -> np.ndarray:
    return np.random.default_rng(20_240_607).integers(0, 1 << 63, coordinates, np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(shingle: np.ndarray, offsets: np.ndarray, coordinates: int) -> np.ndarray:
    """MinHash signatures, one row of 32-bit values per text that has shingles."""
    begin = offsets[:-1][offsets[:-1] < offsets[1:]]
    out = np.empty((len(begin), coordinates), np.uint32)
    if len(begin):
        for j, a in enumerate(_multipliers(coordinates)):
            out[:, j] = np.minimum.reduceat((((shingle ^ (a >> np.uint64(7))) * a) >> np.uint64(32)).astype(np.uint32), begin)
    return out
