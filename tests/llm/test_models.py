"""Classifiers, personal data, vector search and URL lists on small made-up rows."""

from __future__ import annotations

import datetime

import numpy as np
from pyspark.sql import functions as F

from epipanel.llm import personal_data, quality, toxicity, url_lists, vector_search


def labelled(spark, bad: str, good: str, label: str):
    """Made-up texts of random syllables; every third one also holds a telling sentence."""
    rng = np.random.default_rng(1)
    rows = []
    for i in range(240):
        plain = " ".join("".join(rng.choice(["ta", "no", "ri", "ske"], 3)) for _ in range(30))
        rows.append((i, f"{plain}. {bad if i % 3 == 0 else good}. {plain}."))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    return docs, spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)] + [(5, None)], f"doc_id long, {label} int")


def test_toxicity_finds_held_out_documents_and_the_sentence(spark):
    docs, labels = labelled(spark, "you are a gribbler", "you are a neighbour", "toxic")
    model = toxicity.fit_toxicity(docs, labels, F.col("doc_id") < 180)
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all((got[i].score >= 0.5) == (i % 3 == 0) for i in range(180, 240))
    assert [texts[180][s.start : s.end] for s in got[180].offences] == ["you are a gribbler."]
    assert got[900].score == got[901].score == 0


def test_quality_finds_held_out_documents(spark):
    docs, labels = labelled(spark, "this is a line of plain words", "### $$$ !!! | | | ### &&& %%%", "quality")
    model = quality.fit_quality(docs, labels, F.col("doc_id") < 180)
    got = {r.doc_id: r for r in quality.score_quality(docs, model).collect()}
    assert all((got[i].score >= 0.7) == (i % 3 == 0) for i in range(180, 240))
    assert len(got[900].attention) == 1 and 0 <= got[901].score <= 1


def test_personal_data_repeats_in_another_form(spark):
    # Numbers and addresses made up for the test.
    rows = [(i, f"Card 4111 1111 1111 1111 or +1 (456) 555-{2000 + i}, ip 10.0.0.{i % 200}, version {i}.0 and mail a.b{i}@ex.org") for i in range(200)]
    rows += [(900, "Pay by 4111 1111 1111 1111. Again: 4111.1111.1111.1111, room 12"), (901, None), (902, "clean text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data.personal_data(docs).collect()}
    assert [s.kind for s in got[7]] == list(personal_data.KINDS) and all(s.matched for s in got[7])
    assert [(s.kind, s.matched) for s in got[900]] == [("card", True), ("card", False)]
    assert got[901] == got[902] == []
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[900] == "Pay by [card]. Again: [card], room 12" and clean[901] is None


def test_every_repeat_learns_of_a_match(spark):
    # The number is made up for the test. By its looks alone, no mention would count as personal data.
    kinds = len(personal_data.KINDS) + 1
    traits = np.zeros((personal_data.TRAITS, kinds))
    traits[0, 0] = 1.5
    field = personal_data.Field(traits, np.zeros((kinds, kinds)), 3 * np.eye(kinds))
    match, again = "Call +1 456 555 2000.", " Again 456 555 2000, room 12." * 60
    docs = spark.createDataFrame([(1, match + again), (2, again + match), (3, again)], "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data.label_documents(personal_data.find_mentions(docs), field).collect()}
    assert [s.kind for s in got[1]] == [s.kind for s in got[2]] == ["phone"] * 61 and got[3] == []


def test_vector_search_recall(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 16)) + 2 * rng.normal(size=(30, 16)).repeat(100, 0)
    odd = [(9000, None), (9050, [0.0] * 16), (9100, [float("nan")] * 16), (None, [1.0] * 16), (9150, [1.0])]
    df = spark.createDataFrame([*[(i, v.tolist()) for i, v in enumerate(x)], *odd], "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(df, F.col("vec_id") % 50 == 0).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        cosine = unit @ unit[q]
        cosine[q] = -2
        found = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in found] == [1, 2, 3, 4, 5] and np.allclose([cosine[r.vec_id] for r in found], [r.score for r in found])
        hits += len({r.vec_id for r in found} & set(np.argsort(-cosine)[:5].tolist()))
    # The vector of one number counts as filled up with zeros.
    short = sorted((r.rank, r.vec_id) for r in got if r.query_id == 9150)
    hits += len({i for _, i in short} & set(np.argsort(-unit[:, 0])[:5].tolist()))
    assert hits >= 0.9 * 305 and len(got) == 305


def test_vector_search_beside_a_group_of_near_copies(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(size=32) + 1e-3 * rng.normal(size=(1000, 32)), rng.normal(size=(2000, 32))])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(df, (F.col("vec_id") >= 1000) & (F.col("vec_id") % 20 == 0)).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(1000, 3000, 20):
        cosine = unit @ unit[q]
        cosine[q] = -2
        hits += len({r.vec_id for r in got if r.query_id == q} & set(np.argsort(-cosine)[:5].tolist()))
    assert hits >= 0.95 * 500 and len(got) == 500


def test_captures_are_judged_by_the_list_of_their_day(spark):
    def day(n: int) -> datetime.datetime:
        return datetime.datetime(2024, 1, n)

    entries = [("bad.org", day(5), True), ("bad.org", day(9), False), ("BAD.org", day(9), False), ("x.ok.org", day(2), True), (None, day(1), True)]
    captures = [
        (1, "http://bad.org/a", day(4), False), (2, "https://u@www.BAD.org:80/a", day(5), True), (3, "http://bad.org", day(9), False),
        (4, "http://ok.org/x", day(8), False), (5, "http://x.ok.org?q", day(8), True), (6, None, day(8), False), (7, "nonsense", day(8), False), (8, "http://notbad.org", day(6), False),
    ]
    got = url_lists.judge_captures(
        spark.createDataFrame([c[:3] for c in captures], "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "host string, listed_at timestamp, blocked boolean"),
    )
    assert {r.page_id: r.blocked for r in got.collect()} == {c[0]: c[3] for c in captures}
