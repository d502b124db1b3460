"""The codec gives the ids of the tokenizers library for every character there is."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from epipanel.llm import bpe


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_character(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library, codec = Tokenizer.from_file(path), bpe.Codec(path)
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(points), 20_000):
        texts = [f"a{c}b {c}1{c}{c} {c.upper()}'s" for c in map(chr, points[start : start + 20_000])]
        ids, offsets = codec.encode(texts)
        wanted = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
        wrong = [hex(points[start + i]) for i, want in enumerate(wanted) if not np.array_equal(ids[offsets[i] : offsets[i + 1]], want)]
        assert not wrong, wrong[:20]
