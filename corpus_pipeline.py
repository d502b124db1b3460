"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)``, with
``docs`` the documents that the step before has kept, and returns the documents it
keeps with the same columns; the last returns the packed sequences. ``run`` stores
every step's result in the cluster's shared folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm import exact_dedup, near_dedup, packing, personal_data, quality
from epipanel.llm.queries import table, vocabulary
from epipanel.session import checked_broadcast, run_dir, write_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality, learnt from all labels, scores below 0.7."""
    model = quality.fit_quality(docs, table(spark, sf_dir, "labels"), F.lit(True))
    return quality.keep_good(docs, model, 0.7)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by sharing 80% of their five-word shingles.

    Where a ``doc_id`` repeats, its texts are documents of their own: all are
    numbered in the order of their ids, and compared under these numbers.
    """
    if docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return _without_near_copies(spark, docs)
    number = F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id()).alias("doc_id")
    rows = docs.orderBy("doc_id", "text").select(number, "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("others"))
    kept = _without_near_copies(spark, write_table(rows, run_dir(spark, "numbered")))
    return kept.select(*[c if c == "text" else F.col(f"others.`{c}`") for c in docs.columns])


def _without_near_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    found = write_table(near_dedup.near_duplicates(docs), run_dir(spark, "near_copies"))
    return docs.join(checked_broadcast(found.where("not kept").select("doc_id").distinct()), "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into sequences of 1,024 tokens."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), run_dir(spark, name.replace(" ", "_")))
    return docs
