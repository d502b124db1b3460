"""Queries over a folder of corpus tables, each a function of ``(spark, root)``.

Every query applies one operator of this package to a whole table and derives
compact result columns (counts and digests) from what the operator returns.
Vocabulary files come from the folder named by ``TOKENIZER_DIR`` unless given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm import bpe, exact_dedup, lexical_search, near_dedup, packing, personal_data, piece_counts, pivot_search, quality, toxicity, vector_search


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    coded = bpe.encode_documents(table(spark, root, "documents"), tokenizer or vocabulary("word_bpe_49k.json"), decode=True)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Place of every document, or of its pieces, in sequences of 1,024 tokens."""
    docs = table(spark, root, "documents")
    return packing.pack_documents(docs, tokenizer or vocabulary("byte_bpe_50k.json"), keep_ids=False)


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies among all documents, and which of each group stays."""
    return exact_dedup.exact_duplicates(table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by sharing 80% of their four-word shingles."""
    return near_dedup.near_duplicates(table(spark, root, "documents"), words=4)


def fold(parts: int) -> Column:
    """A fixed number from 0 to ``parts - 1`` for each ``doc_id``, to hold documents out of a fit."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def _decided(scored: DataFrame, held_out: Column, threshold: float, more: str) -> DataFrame:
    held_out = F.coalesce(held_out, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), more)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels, with the offending sentences."""
    docs = table(spark, root, "documents")
    model = toxicity.fit_toxicity(docs, table(spark, root, "labels"), fold(5) != 0)
    return _decided(toxicity.score_toxicity(docs, model), fold(5) == 0, 0.5, "offences")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labels, with the passages' weights."""
    docs = table(spark, root, "documents")
    model = quality.fit_quality(docs, table(spark, root, "labels"), fold(4) != 2)
    return _decided(quality.score_quality(docs, model), fold(4) == 2, 0.7, "attention")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors to every fiftieth vector."""
    return vector_search.nearest_vectors(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def largest_embedding_products(spark: SparkSession, root: str) -> DataFrame:
    """The five largest integer inner products of every fiftieth vector with all others."""
    return pivot_search.largest_products(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def best_matching_documents(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that match the words of each benchmark item best."""
    return lexical_search.search(table(spark, root, "documents"), table(spark, root, "benchmark"))


def documents_with_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: how many pattern matches of each kind, their digest, and all spans."""
    found = personal_data.personal_data(table(spark, root, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(matched, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    matched = F.filter("spans", lambda s: s.matched)
    counts = [number(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(matched), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def counted_word_pieces(spark: SparkSession, root: str, vocabulary_file: str | None = None) -> DataFrame:
    """Number of words and of greedy word pieces of every document."""
    return piece_counts.count_pieces(table(spark, root, "documents"), vocabulary_file or vocabulary("byte_bpe_50k.json"))
