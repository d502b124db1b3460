"""Empty tables, nulls in every column and missing labels, for every corpus operator and the pipeline."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from epipanel.llm import bpe, exact_dedup, near_dedup, packing, personal_data, piece_counts, quality, toxicity, url_lists, vector_search
from epipanel.session import run_dir

# The extra columns have names that the operators use for their own results.
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING = f"{DOCS}, score double, label int, weight double, kept boolean, spans string, ids string, piece int, hash long"
LABELS = "doc_id long, quality int, toxic int"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def operators(labels):
    """Every operator on documents, by name; each returns a row per document."""
    return {
        "quality": lambda d: quality.score_quality(d, quality.fit_quality(d, labels, F.lit(True))),
        "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.fit_toxicity(d, labels, F.lit(True))),
        "codec": lambda d: bpe.encode_documents(d, vocabulary("word_bpe_49k.json"), decode=True),
        "packing": lambda d: packing.pack_documents(d, vocabulary("byte_bpe_50k.json")),
        "pieces": lambda d: piece_counts.count_pieces(d, vocabulary("byte_bpe_50k.json")),
        "personal data": personal_data.personal_data,
        "redaction": personal_data.redact,
        "exact copies": exact_dedup.exact_duplicates,
        "near copies": near_dedup.near_duplicates,
    }


NAMES = list(operators(None))


@pytest.mark.parametrize("name", NAMES)
def test_empty_and_null_documents(spark, name):
    labels = spark.createDataFrame([], LABELS)
    run = operators(labels)[name]
    assert run(spark.createDataFrame([], CLASHING)).collect() == []
    nulls = [(None,) * 13, (None,) * 13, (1,) + (None,) * 12, (1,) + (None,) * 12, (2, "") + (None,) * 11]
    got = run(spark.createDataFrame(nulls, CLASHING)).collect()
    assert Counter(r.doc_id for r in got) == {None: 2, 1: 2, 2: 1}


def test_scores_without_two_classes_of_labels(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, "more. words")], "doc_id long, text string")
    for rows, good, bad in (([], 1, 0), ([(1, 0, 0)], 0, 0), ([(2, 1, 1)], 1, 1)):
        labels = spark.createDataFrame(rows, LABELS)
        scores = quality.score_quality(docs, quality.fit_quality(docs, labels, F.lit(True)))
        assert [r.score for r in scores.collect()] == pytest.approx([good] * 2)
        scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels, F.lit(True)))
        assert [r.score for r in scores.collect()] == pytest.approx([bad] * 2)


def test_vectors_that_take_no_part(spark):
    schema = "vec_id long, embedding array<double>, score double, rank int"
    every = F.lit(True)
    assert vector_search.nearest_vectors(spark.createDataFrame([], schema), every).collect() == []
    odd = [(1, None, None, None), (2, [], None, None), (3, [0.0, 0.0], None, None), (None, None, None, None)]
    assert vector_search.nearest_vectors(spark.createDataFrame(odd, schema), every).collect() == []
    few = spark.createDataFrame([*odd, (7, [1.0, 0.0], 0.0, 0), (9, [1.0, 1.0], 0.0, 0), (8, [2.0, 2.0], 0.0, 0)], schema)
    got = {(r.query_id, r.rank): r.vec_id for r in vector_search.nearest_vectors(few, every).collect()}
    assert got == {(7, 1): 8, (7, 2): 9, (8, 1): 9, (8, 2): 7, (9, 1): 8, (9, 2): 7}


def test_empty_captures_and_lists(spark):
    captures = spark.createDataFrame([], "page_id long, url string, fetched_at timestamp")
    entries = spark.createDataFrame([], "host string, listed_at timestamp, blocked boolean")
    assert url_lists.judge_captures(captures, entries).collect() == []
    one = spark.sql("select 1L page_id, 'http://a.org' url, timestamp'2024-01-01' fetched_at union all select null, null, null")
    assert {(r.page_id, r.blocked) for r in url_lists.judge_captures(one, entries).collect()} == {(1, False), (None, False)}


def folder(spark, docs, labels) -> str:
    path = run_dir(spark, "corpus")
    spark.createDataFrame(docs, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{path}/labels.parquet")
    return path



def test_stages_keep_columns_of_any_name(spark):
    extra = ["id", "text_sha256", "own_digest", "digest", "document", "rows", "kept", "recipe", "component_id", "others", "score", "spans", "count"]
    docs = [(i, f"some words about number {i} " * 9, "en", "web", 0, *[f"{name} {i}" for name in extra]) for i in (1, 2, 3)]
    docs += [(4, docs[0][1], "en", "web", 0, *extra), (3, "another text", "en", "web", 0, *extra)]
    table = spark.createDataFrame(docs, DOCS + "".join(f", {name} string" for name in extra))
    path = folder(spark, [], [(1, 1, 0)])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, table, path)
        assert got.columns == table.columns, name
        rows = {(r.doc_id, r.id, r.kept, r.others, r["count"]) for r in got.collect()}
        assert rows <= {(d[0], d[5], d[11], d[14], d[17]) for d in docs} and len(rows) == (4 if name in ("exact copies", "near copies") else 5), name
    assert len(corpus_pipeline.STAGES[-1][1](spark, table, path).collect()) == 5


def test_pipeline_without_documents(spark):
    assert corpus_pipeline.run(spark, folder(spark, [], [])).collect() == []
    rows = corpus_pipeline.run(spark, folder(spark, [(None,) * 5, (3, "", None, None, 0)], [])).collect()
    assert len({r.doc_id for r in rows}) == len(rows) == 1  # both texts count as empty, so one stays


def test_near_copies_of_a_repeated_id(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in ("one", "two", "three")]
    rows = [(1, texts[0]), (5, texts[0] + " more"), (5, texts[1]), (9, texts[1] + " more"), (9, texts[2]), (None, texts[2])]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], DOCS)
    got = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert got.columns == docs.columns
    assert {(r.doc_id, r.text, r.n_chars) for r in got.collect()} == {(i, t, len(t)) for i, t in (rows[0], rows[2], rows[4], rows[5])}


def test_pipeline_keeps_clean_documents_once(spark):
    # Made-up prose and junk; the address is made up too.
    rng = np.random.default_rng(1)
    texts = [" ".join("".join(rng.choice(["ta", "no", "ri", "ske"], 3)) for _ in range(150)) + "." for _ in range(60)]
    docs = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)]
    junk = [(100 + i, " ".join(rng.choice(["###", "$$$", "|", "&&&"], 150)), "en", "web", 0) for i in range(60)]
    copy, near, mail = texts[0].upper(), texts[1] + " one more", texts[2][:400] + " write to someone@example.org"
    docs += [*junk, (200, copy, "en", "web", 0), (201, near, "en", "web", 0), (202, mail, "en", "web", 0)]
    labels = [(i, 1, 0) for i in range(40)] + [(100 + i, 0, 0) for i in range(40)]
    rows = corpus_pipeline.run(spark, folder(spark, docs, labels)).collect()
    kept = {r.doc_id for r in rows}
    assert kept == set(range(1, 60)) | {200, 202}
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    packed = [i for r in sorted(rows, key=lambda r: r.piece) if r.doc_id == 202 for i in r.ids]
    assert tokenizer.decode(packed[:-1], skip_special_tokens=False).endswith(" write to [email]")
