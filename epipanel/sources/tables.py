"""Readers for the input tables of a data folder.

A data folder holds one Parquet file or directory per table, named
``<table>.parquet``. Readers apply the declared schema, so a file whose columns
do not match fails loudly instead of being silently re-typed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from epipanel.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table of ``root`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Tables:
    """Lazy access to the input tables of one data folder."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)
