"""Stay records: case flags, distinct stays, counts by zone, quality and lateness profiles.

Copies of a stay share its ``record_id`` and all of its values, so filters on
record columns may run before the one-row-per-stay step: they drop all copies
of a stay or none. Filtering first shrinks the one shuffle the records need,
the exchange on ``record_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.functions.cases import case_flag, level_of, recode_age_group
from epipanel.functions.mathx import safe_div
from epipanel.session import reliable_checkpoint
from epipanel.study import DEFAULT_STUDY, Study


def flag_cases(records: DataFrame) -> DataFrame:
    """One row per input row: record_id, rsv, rsv_prim, case_flag."""
    return records.select("record_id", "rsv", "rsv_prim", case_flag().alias("case_flag"))


def recode_records(records: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """One row per input row: record_id, age_band, age_group, level."""
    grp = recode_age_group("age_band", study.band_to_group)
    return records.select(
        "record_id",
        "age_band",
        grp.alias("age_group"),
        level_of(grp, study.groups).alias("level"),
    )


def distinct_stays(records: DataFrame) -> DataFrame:
    """One row per ``record_id``.

    Copies of a stay are identical in every column, so a distinct over the
    projected columns keeps exactly one row per id. It plans as a hash
    aggregate on the columns themselves (no per-row aggregation buffer, no
    sort), exchanged on a hash that includes the uniformly spread record_id.
    """
    return records.distinct()


def study_stays(
    records: DataFrame,
    study: Study = DEFAULT_STUDY,
    require_known_band: bool = True,
) -> DataFrame:
    """Distinct stays of the study seasons with a zone, flagged as cases.

    Returns admit_month, zip, age_band, age_group, case. With
    ``require_known_band`` stays whose band is not one of the record bands drop.
    """
    cond = F.col("season").isin(study.seasons) & F.col("zip").isNotNull()
    if require_known_band:
        cond = cond & F.col("age_band").isin(study.bands)
    kept = records.select("record_id", "zip", "age_band", "season", "admit_month", "rsv", "rsv_prim").where(cond)
    return distinct_stays(kept).select(
        "record_id",
        "admit_month",
        "zip",
        "age_band",
        recode_age_group("age_band", study.band_to_group).alias("age_group"),
        case_flag().alias("case"),
    )


def count_cases_by_zone(records: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Cases and stays per (admit_month, zip, age_band); a null band is its own group."""
    stays = study_stays(records, study, require_known_band=False)
    return stays.groupBy("admit_month", "zip", "age_band").agg(
        F.coalesce(F.sum("case"), F.lit(0)).cast("long").alias("n"),
        F.count(F.lit(1)).alias("records"),
    )


def co_diagnoses(records: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """How often each diagnosis code occurs in stays with the infection and in others, per age group.

    A code counts once per stay. Returns age_group, code, cases and others (stays with the
    code, with and without the infection), case_share and other_share (of all such stays
    of the group, with or without codes) and their ratio. Stays with an undecided flag
    or no known age group take no part.
    """
    group, case = recode_age_group("age_band", study.band_to_group), case_flag()
    kept = records.select("record_id", group.alias("age_group"), case.alias("case"), "dx_codes").where("age_group is not null and case is not null")
    # The null code stands for the stay itself, so one pass counts stays and codes.
    codes = F.concat(F.array(F.lit(None).cast("string")), F.array_compact(F.array_distinct(F.coalesce("dx_codes", F.array().cast("array<string>")))))
    counts = distinct_stays(kept).select("age_group", "case", F.explode(codes).alias("code")).groupBy("age_group", "code").agg(
        F.sum("case").cast("long").alias("cases"), F.sum(1 - F.col("case")).cast("long").alias("others")
    )
    counts = reliable_checkpoint(counts)
    totals = counts.where("code is null").select("age_group", F.col("cases").alias("all_cases"), F.col("others").alias("all_others"))
    shares = counts.where("code is not null").join(F.broadcast(totals), "age_group").select(
        "age_group", "code", "cases", "others",
        safe_div(F.col("cases"), F.col("all_cases")).alias("case_share"),
        safe_div(F.col("others"), F.col("all_others")).alias("other_share"),
    )
    return shares.withColumn("ratio", safe_div(F.col("case_share"), F.col("other_share")))


def quality_problems(records: DataFrame, known_zones: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Rows per (admit_month, problem) of raw input rows; months without problems have none.

    ``known_zones`` holds one column ``zone`` with every zone of the crosswalk.
    """
    zones = F.broadcast(known_zones.select(F.col("zone").alias("_zone"), F.lit(True).alias("_known")).distinct())
    raw = records.select("record_id", "zip", "age_band", "season", "admit_month", "rsv", "rsv_prim")
    tagged = raw.join(zones, raw.zip == zones._zone, "left")
    checks = [
        ("null_zip", F.col("zip").isNull()),
        ("null_age_band", F.col("age_band").isNull()),
        ("null_season", F.col("season").isNull()),
        ("null_flag", F.col("rsv").isNull() | F.col("rsv_prim").isNull()),
        ("unknown_zone", F.col("zip").isNotNull() & F.col("_known").isNull()),
        ("off_window", (F.col("admit_month") < F.lit(study.start)) | (F.col("admit_month") > F.lit(study.end))),
        ("prim_without_any", (F.col("rsv_prim") == 1) & (F.col("rsv") == 0)),
    ]
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )
    row_problems = (
        tagged.select("admit_month", F.explode(problems).alias("problem"))
        .groupBy("admit_month", "problem")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    repeats = (
        raw.groupBy("record_id", "admit_month")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .groupBy("admit_month")
        .agg(F.sum(F.col("copies") - 1).cast("long").alias("rows"))
        .select("admit_month", F.lit("repeat").alias("problem"), "rows")
    )
    return row_problems.unionByName(repeats)


def load_lag_profile(records: DataFrame, late_days: int = 180, probs: tuple[float, float] = (0.5, 0.95)) -> DataFrame:
    """Days from admission month to loading, per season (null season is its own row).

    Quantiles are nearest-rank: the smallest lag with at least p of the season's
    stays at or below it. Lags are whole days, so a per-(season, lag) histogram
    with a running sum over its distinct lags gives them exactly; its size is
    bounded by the span of days, not by the number of stays. All other columns
    come from the same histogram, so the records are read once.
    """
    stays = distinct_stays(records.select("record_id", "season", "admit_month", "loaded_at", "rsv", "rsv_prim"))
    lagged = stays.select(
        "season",
        F.datediff(F.to_date("loaded_at"), F.col("admit_month")).alias("lag"),
        case_flag().alias("case"),
    )
    late = F.col("lag") > late_days
    hist = lagged.groupBy("season", "lag").agg(
        F.count(F.lit(1)).alias("k"), F.count(F.when(late & (F.col("case") == 1), 1)).alias("late_cases")
    )
    season = Window.partitionBy("season")
    cum = hist.withColumn("cum", F.sum("k").over(season.orderBy("lag").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    cum = cum.withColumn("records", F.sum("k").over(season))
    quantiles = [
        F.min(F.when(F.col("cum") >= F.lit(p) * F.col("records"), F.col("lag"))).cast("int").alias(f"p{round(p * 100):d}") for p in probs
    ]
    return cum.groupBy("season").agg(
        F.sum("k").alias("records"),
        *quantiles,
        F.coalesce(F.sum(F.when(late, F.col("k"))), F.lit(0)).cast("long").alias("late"),
        F.sum("late_cases").alias("late_cases"),
    )
