"""Census sex-by-age variable codes and the five-year band and group they belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.study import GROUPS

# Five-year band (1 = 0-4, ..., 18 = 85 and over) of the male codes B01001_003 to
# B01001_025, in code order. Female codes are the male code + 24, same band.
MALE_CODE_BANDS: tuple[int, ...] = (1, 2, 3, 4, 4, 5, 5, 5, 6, 7, 8, 9, 10, 11, 12, 13, 13, 14, 14, 15, 16, 17, 18)
FIRST_MALE_CODE = 3
FEMALE_OFFSET = 24

# Study group of each five-year band: 1; 2-4; 5-12; 13-18.
BAND_GROUP_BOUNDS: tuple[tuple[int, int, str], ...] = (
    (1, 1, GROUPS[0]),
    (2, 4, GROUPS[1]),
    (5, 12, GROUPS[2]),
    (13, 18, GROUPS[3]),
)


def variable_code(code: int) -> str:
    return f"B01001_{code:03d}"


def code_bands() -> list[tuple[str, int]]:
    """(variable, band) for the 46 sex-by-age band variables."""
    rows = []
    for i, band in enumerate(MALE_CODE_BANDS):
        male = FIRST_MALE_CODE + i
        rows.append((variable_code(male), band))
        rows.append((variable_code(male + FEMALE_OFFSET), band))
    return rows


def code_band_table(spark: SparkSession) -> DataFrame:
    """The 46-row variable -> band table; small and fixed, so it is broadcast."""
    schema = T.StructType([T.StructField("variable", T.StringType()), T.StructField("band", T.IntegerType())])
    return F.broadcast(spark.createDataFrame(code_bands(), schema))


def band_group(band: Column | str) -> Column:
    """Study age group of a five-year band number; null outside 1..18."""
    c = F.col(band) if isinstance(band, str) else band
    expr = None
    for lo, hi, g in BAND_GROUP_BOUNDS:
        cond = c.between(lo, hi)
        expr = F.when(cond, F.lit(g)) if expr is None else expr.when(cond, F.lit(g))
    return expr.otherwise(F.lit(None).cast("string"))


def band_group_table(spark: SparkSession) -> DataFrame:
    """(band, grp) for the 18 bands."""
    rows = [(b, g) for lo, hi, g in BAND_GROUP_BOUNDS for b in range(lo, hi + 1)]
    schema = T.StructType([T.StructField("band", T.IntegerType()), T.StructField("grp", T.StringType())])
    return F.broadcast(spark.createDataFrame(rows, schema))


def county_of_name(name: Column | str) -> Column:
    """County part of a census area name: the text before the first comma."""
    c = F.col(name) if isinstance(name, str) else name
    return F.substring_index(c, ",", 1)
