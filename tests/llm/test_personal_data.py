"""Personal data against the plain patterns, and labels of documents by themselves. All addresses and numbers are made up."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from epipanel.llm import personal_data, queries
from epipanel.session import run_dir

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def holds(kind: str, span: str) -> bool:
    digits = [int(c) for c in span if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in span.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text or "") if holds(kind, m[0])]


def made_up_texts() -> list[str | None]:
    rng = random.Random(11)
    pieces = ["anna.b@example.org", "anna.b", "4111 1111 1111 1111", "4111-1111.1111 1111", "10.0.0.255", "10.0.0.256", "+49 (30) 1234-567", "30 1234567", "é", "@", "."]
    texts: list[str | None] = [None, "", "no data"]
    texts += [" ".join(rng.choices([*pieces, "word", "12", "2024"], k=rng.randrange(1, 40))) for _ in range(150)]
    return texts + ["".join(rng.choices("0123456789.+-@ a", k=60)) for _ in range(300)]


def test_query_reports_every_pattern_match(spark):
    texts = made_up_texts()
    root = run_dir(spark, "personal_data_test")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{root}/documents.parquet")
    got = {r.doc_id: r for r in queries.documents_with_personal_data(spark, root).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = plain_spans(text)
        joined = [f"{kind}:{start}:{end}" for kind, start, end in want]
        assert got[i].base_sha256 == hashlib.sha256(",".join(joined).encode()).hexdigest()
        assert [got[i][f"n_{kind}"] for kind in PATTERNS] == [sum(kind == k for k, *_ in want) for kind in PATTERNS]
        assert set(joined) <= set(got[i].spans.split(",")) | {""}


def graph(texts: list[str]) -> personal_data.Mentions:
    return personal_data.Mentions.of(*personal_data._lists(texts)[2:])


@pytest.fixture(scope="module")
def field() -> personal_data.Field:
    return personal_data.fit_field(graph([t or "" for t in made_up_texts()]))


def test_labels_do_not_depend_on_other_documents(field):
    texts = [t or "" for t in made_up_texts()]
    together = personal_data.label_mentions(graph(texts), field)
    alone = [personal_data.label_mentions(graph([t]), field) for t in texts]
    assert together.tolist() == np.concatenate(alone).tolist()


def test_one_very_long_text_full_of_numbers(field):
    number = "+49 30 1234567"
    text = f"{number} x " + " ".join(f"{i:08d} x" for i in range(150_000)) + " 30 1234567"
    found = graph([text])
    tracemalloc.start()
    labels = personal_data.label_mentions(found, field)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(labels) == 150_002 and labels[0] == 3
    assert peak < 150e6


def test_slices_hold_few_mentions():
    lists = pa.array([[0] * n for n in (5, 0, 7, 30, 1, 1)], pa.list_(pa.int32()))
    batch = pa.RecordBatch.from_arrays([lists], ["kind"])
    parts = list(personal_data.chunks(iter([batch]), "kind", 10))
    assert [part.num_rows for part in parts] == [2, 1, 1, 2]
