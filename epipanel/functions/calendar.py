"""Month calendars and epoch indices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def month_calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per month start in [start, end]: ``period`` and 1-based ``epoch``.

    Generated by ``sequence`` inside Spark; its size is the number of months.
    """
    seq = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 MONTH"))
    return (
        spark.range(1)
        .select(F.posexplode(seq).alias("pos", "period"))
        .select(F.col("period"), (F.col("pos") + 1).cast("int").alias("epoch"))
    )


def epoch_of(period: Column | str, start: dt.date) -> Column:
    """1 + whole months from ``start`` to ``period``."""
    c = F.col(period) if isinstance(period, str) else period
    return (F.months_between(c, F.lit(start)) + 1).cast("int")
