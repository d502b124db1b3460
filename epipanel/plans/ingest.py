"""Curating the raw stay records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epipanel.operators.ingest import curate
from epipanel.session import run_dir
from epipanel.sources import tables


def ingest_case_records(spark: SparkSession, root: str) -> DataFrame:
    """Read records under the declared schema, keep one row per stay, set aside bad rows,
    and write the curated table (partitioned by admit month), the quarantine and a report."""
    result = curate(tables(spark, root).case_records, run_dir(spark, "ingest"))
    return result.curated
