"""Curating raw stay records: one row per stay, validation, quarantine and counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.functions.cases import season_label, strict_case_flag
from epipanel.session import write_table
from epipanel.study import BAND_TO_GROUP

CURATED_COLUMNS = ("record_id", "zip", "age_band", "season", "admit_month", "case_flag", "n_dx", "loaded_at")


@dataclass
class IngestResult:
    curated: DataFrame
    quarantine: DataFrame
    report: DataFrame


def latest_copy(records: DataFrame) -> DataFrame:
    """One row per record_id: the copy with the latest loaded_at, plus ``copies``.

    Both windows share one exchange on record_id and one sort.
    """
    copies = Window.partitionBy("record_id").orderBy(F.col("loaded_at").desc_nulls_last())
    whole = copies.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    numbered = records.withColumn("_nth", F.row_number().over(copies)).withColumn("copies", F.count(F.lit(1)).over(whole))
    return numbered.where("_nth = 1").drop("_nth")


def problems(df: DataFrame) -> F.Column:
    """Reasons a curated row is bad, separated by commas (empty when the row is good)."""
    z = F.trim(F.col("zip"))
    checks = [
        ("zip_missing", F.col("zip").isNull()),
        ("zip_not_five_digits", F.col("zip").isNotNull() & ~z.rlike(r"^[0-9]{5}$")),
        ("age_band_unknown", F.col("age_band").isNull() | ~F.col("age_band").isin(list(BAND_TO_GROUP))),
        ("admit_month_not_first", F.dayofmonth("admit_month") != 1),
        ("season_mismatch", F.col("season").isNotNull() & (F.col("season") != season_label("admit_month"))),
    ]
    return F.concat_ws(",", *[F.when(c, F.lit(n)) for n, c in checks])


def curate(records: DataFrame, out_dir: str) -> IngestResult:
    """Deduplicate, validate and write: curated rows partitioned by admit_month, bad rows
    with their reasons to a quarantine table, and a one-row report of counts."""
    # Only the number of codes is kept, so the lists of codes are neither shuffled nor stored.
    counted = records.withColumn("n_dx", F.size("dx_codes").cast("int")).drop("dx_codes")
    stays = latest_copy(counted).withColumn("_why", problems(counted))
    stays = stays.persist(StorageLevel.MEMORY_AND_DISK)
    good = stays.where(F.col("_why") == "").select(
        "record_id",
        F.trim("zip").alias("zip"),
        "age_band",
        "season",
        "admit_month",
        strict_case_flag().alias("case_flag"),
        "n_dx",
        "loaded_at",
    )
    bad = stays.where(F.col("_why") != "").select(
        "record_id", "zip", "age_band", "season", "admit_month", "rsv", "rsv_prim", "loaded_at",
        F.col("_why").alias("reason"),
    )
    # Rebalancing brings a month's rows together and splits months that are too large for a task.
    good = good.hint("rebalance", F.col("admit_month"))
    curated = write_table(good, f"{out_dir}/curated", partition_by=["admit_month"])
    quarantine = write_table(bad, f"{out_dir}/quarantine")
    counts = stays.agg(
        F.sum("copies").cast("long").alias("read"),
        F.count(F.when(F.col("_why") == "", 1)).cast("long").alias("kept"),
        F.sum(F.col("copies") - 1).cast("long").alias("repeated"),
        F.count(F.when(F.col("_why") != "", 1)).cast("long").alias("quarantined"),
    )
    report = write_table(counts, f"{out_dir}/report")
    stays.unpersist()
    return IngestResult(curated, quarantine, report)
