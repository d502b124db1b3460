"""Design rows of the endemic model as sparse (term, value) tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.functions.mathx import annual_cos, annual_sin


def indicator_design(shares: DataFrame, counties: Sequence[str], groups: Sequence[str]) -> DataFrame:
    """Non-zero design terms per unit: '1', 'grp:<g>' and 'county:<c>' without the
    first level, and 'log_e' = ln(e). ``shares`` has county, age_group, log_e."""
    base_g, base_c = groups[0], sorted(counties)[0]
    one = shares.select("county", "age_group", F.lit("1").alias("term"), F.lit(1.0).alias("value"))
    grp = shares.where(F.col("age_group") != base_g).select(
        "county", "age_group", F.concat(F.lit("grp:"), "age_group").alias("term"), F.lit(1.0).alias("value")
    )
    cty = shares.where(F.col("county") != base_c).select(
        "county", "age_group", F.concat(F.lit("county:"), "county").alias("term"), F.lit(1.0).alias("value")
    )
    loge = shares.where(F.col("log_e").isNotNull() & (F.col("log_e") != 0)).select(
        "county", "age_group", F.lit("log_e").alias("term"), F.col("log_e").alias("value")
    )
    return one.unionByName(grp).unionByName(cty).unionByName(loge)


def seasonal_design(cells: DataFrame) -> DataFrame:
    """'sin:<g>' and 'cos:<g>' of each cell's own group, t = epoch - 1.

    ``cells`` has period, epoch, county, age_group.
    """
    t = F.col("epoch") - 1
    terms = F.array(
        F.struct(F.concat(F.lit("sin:"), "age_group").alias("term"), annual_sin(t).alias("value")),
        F.struct(F.concat(F.lit("cos:"), "age_group").alias("term"), annual_cos(t).alias("value")),
    )
    return cells.select("period", "county", "age_group", F.explode(terms).alias("_t")).select(
        "period", "county", "age_group", "_t.term", "_t.value"
    )
