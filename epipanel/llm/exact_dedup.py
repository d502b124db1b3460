"""Exact duplicate texts by content-defined chunks.

Each text is cut where its own content says so, and every chunk gets a short
identifier. Two texts are equal when their ordered identifier lists are equal, so
only identifiers travel between executors; a text is read once where it lies.

A 64-bit identifier is trusted only after a check over the whole corpus that no
two different chunks share it. Texts that hold a shared one are compared by the
chunks' digests instead. All work is done by DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.session import checked_broadcast, run_dir, write_table

# A chunk ends at the first sentence or line end after 256 characters, or else after 2,048.
CHUNK = r"(?s).{256,2047}?[.!?\n]|.{1,2048}"


def normalised(text: Column) -> Column:
    """Text with A-Z lower-cased and all else kept; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def chunk_lists(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_sha256`` and the ordered chunks of each normalised text.

    A chunk is its identifier ``id`` and an independent ``digest``, both 64 bits.
    """
    text = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    return text.select(
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.transform(
            F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)),
            lambda c: F.struct(F.xxhash64(c).alias("id"), F.xxhash64(F.sha2(c, 256)).alias("digest")),
        ).alias("chunks"),
    )


def shared_identifiers(lists: DataFrame) -> DataFrame:
    """Identifiers that two different chunks share."""
    chunks = lists.select(F.inline("chunks"))
    return chunks.groupBy("id").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).where("low <> high").select("id")


def recipes(lists: DataFrame) -> DataFrame:
    """Chunk lists with the ordered ``recipe`` that stands for each text."""
    shared = write_table(shared_identifiers(lists), run_dir(lists.sparkSession, "shared_identifiers"))
    doubtful = (
        lists.select("text_sha256", F.explode("chunks.id").alias("id"))
        .join(checked_broadcast(shared), "id", "left_semi")
        .select("text_sha256", F.lit(True).alias("doubtful"))
        .distinct()
    )
    return lists.join(doubtful, "text_sha256", "left").select(
        "doc_id", "text_sha256", F.when(F.col("doubtful"), F.col("chunks.digest")).otherwise(F.col("chunks.id")).alias("recipe")
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents whose texts are equal after lower-casing A-Z.

    Reads ``doc_id`` and ``text`` and ignores other columns; null text counts as
    empty, and all empty texts are equal. Returns a row per input row: ``doc_id``,
    ``keep_id`` (the largest ``doc_id`` of its group, the one that stays),
    ``group_size`` (rows), ``kept`` and ``text_sha256`` (of the normalised text).
    Repeated rows of the ``doc_id`` that stays are all marked as kept.
    """
    lists = write_table(chunk_lists(docs), run_dir(docs.sparkSession, "chunk_lists"))
    listed = recipes(lists)
    groups = listed.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return listed.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with all its columns.

    Only ids are compared with the documents, unless a ``doc_id`` repeats: then
    those few documents are told apart by their texts.
    """
    found = write_table(exact_duplicates(docs), run_dir(docs.sparkSession, "duplicates"))
    ids = found.groupBy("doc_id").agg(F.count("*").alias("rows"), F.bool_and("kept").alias("kept"))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))  # keeps the documents' names apart from those used here
    own = F.col("document.doc_id").eqNullSafe(F.col("doc_id"))
    single = whole.join(checked_broadcast(ids.where("rows > 1 or not kept").select("doc_id")), own, "left_anti")
    repeated = whole.join(checked_broadcast(ids.where("rows > 1").select("doc_id")), own, "left_semi")
    repeated = repeated.withColumns({"id": F.col("document.doc_id"), "digest": F.sha2(normalised(F.col("document.text")), 256)})
    stay = found.where("kept").select("doc_id", "text_sha256").distinct()
    repeated = repeated.join(stay, own & (F.col("digest") == F.col("text_sha256")), "left_semi").dropDuplicates(["id", "digest"])
    return single.unionByName(repeated.select("document")).select("document.*")
