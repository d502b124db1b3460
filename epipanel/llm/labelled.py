"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, per_class: int) -> DataFrame:
    """``text``, ``label`` (0 or 1) and ``weight`` of a sample of labelled documents.

    At most ``per_class`` documents of each class are taken, those whose ids have
    the smallest hashes, among the ids that meet the condition ``learn``. Weights
    restore the classes' shares among all such labels. Labels other than 0 and 1
    are left out. The sampled ids are bounded, so they are broadcast to the texts.
    The sample may lack a class, or be empty, where the labels or the texts do.
    """
    usable = labels.where(learn & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    parts = []
    for value in (0, 1):
        count = counts.get(value, 0)
        part = usable.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        parts.append(part.withColumn("weight", F.lit(count / max(min(count, per_class), 1) / max(sum(counts.values()), 1))))
    return docs.select("doc_id", "text").join(F.broadcast(parts[0].unionByName(parts[1])), "doc_id").drop("doc_id")
