"""Reshaping: wide export of the panel, per-series vectors, wide and long draws."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.study import GROUPS


def pivot_wide(panel: DataFrame) -> DataFrame:
    """One row per period with a map from unit label to n, entries sorted by label.

    A map column keeps the export schema fixed whatever the number of units.
    """
    entries = F.array_sort(F.collect_list(F.struct(F.col("label"), F.col("n"))))
    return panel.groupBy("period").agg(F.map_from_entries(entries).alias("counts"))


def series_vectors(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per series: ``keys``, counts (n ordered by epoch) and population."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col("epoch"), F.col("n"))))
    return series.groupBy(*keys).agg(
        F.transform(ordered, lambda x: x["n"]).alias("counts"),
        F.max("population").cast("long").alias("population"),
    )


def draws_wide(draws: DataFrame, param: str = "trans", series_order: Sequence[str] = GROUPS) -> DataFrame:
    """One row per (model, chain, iter); column ``<param>_i`` holds series i's value.

    A pivot with the series values listed up front needs no extra pass to find them.
    """
    one = draws.where(F.col("param") == param)
    wide = one.groupBy("model", "chain", "iter").pivot("series", list(series_order)).agg(F.first("value"))
    return wide.select(
        "model",
        "chain",
        "iter",
        *[F.col(f"`{s}`").alias(f"{param}_{i + 1}") for i, s in enumerate(series_order)],
    )


def draws_long(wide: DataFrame, param: str = "trans", series_order: Sequence[str] = GROUPS) -> DataFrame:
    """Inverse of :func:`draws_wide`: indexed columns back to (series, value) rows."""
    cols = [f"{param}_{i + 1}" for i in range(len(series_order))]
    long = wide.unpivot(["model", "chain", "iter"], cols, "name", "value").where(F.col("value").isNotNull())
    idx = F.regexp_extract("name", r"_(\d+)$", 1).cast("int")
    lookup = F.array(*[F.lit(s) for s in series_order])
    return long.select(
        "model",
        F.element_at(lookup, idx).alias("series"),
        F.lit(param).alias("param"),
        "chain",
        "iter",
        "value",
    )
