"""The gap-free month x county x age-group panel and the reports built on it.

Only the first aggregation reads record-sized data: stays are counted per
(month, zone, group) with map-side partial aggregation, so a zone holding a
large share of all stays is reduced inside each map task before the shuffle.
Everything after that is panel-sized (months x counties x groups).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.functions.calendar import month_calendar
from epipanel.functions.cases import level_of, season_label
from epipanel.functions.labels import unit_label
from epipanel.functions.mathx import safe_div
from epipanel.operators.geography import attach_county, resolve_zone_county
from epipanel.operators.population import population_table
from epipanel.operators.harmonic import fit_harmonic
from epipanel.operators.records import study_stays
from epipanel.session import reliable_checkpoint
from epipanel.study import DEFAULT_STUDY, Study


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row (a broadcast of one row)."""
    return df.join(F.broadcast(one_row), how="cross")


def county_group_counts(
    records: DataFrame, xwalk: DataFrame, lookup: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Cases and stays per (admit_month, county, age_group) of the study counties."""
    stays = study_stays(records, study, require_known_band=True)
    by_zone = stays.groupBy("admit_month", "zip", "age_group").agg(
        F.coalesce(F.sum("case"), F.lit(0)).cast("long").alias("n"),
        F.count(F.lit(1)).alias("records"),
    )
    zone_map = resolve_zone_county(xwalk, lookup, study.state).where(F.col("county").isin(list(study.counties)))
    return (
        attach_county(by_zone, zone_map, "zip")
        .groupBy("admit_month", "county", "age_group")
        .agg(F.sum("n").cast("long").alias("n"), F.sum("records").cast("long").alias("records"))
    )


def unit_grid(spark, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Every (period, epoch, county, age_group) of the study: T x counties x groups rows."""
    cal = month_calendar(spark, study.start, study.end)
    return cal.select(
        "period", "epoch", F.explode(F.array(*[F.lit(c) for c in study.sorted_counties])).alias("county")
    ).select("period", "epoch", "county", F.explode(F.array(*[F.lit(g) for g in study.groups])).alias("age_group"))


def case_grid(records: DataFrame, xwalk: DataFrame, lookup: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Cases ``n`` of every period, county and age group of the study, 0 where there are none."""
    counts = county_group_counts(records, xwalk, lookup, study).select(F.col("admit_month").alias("period"), "county", "age_group", "n")
    grid = unit_grid(records.sparkSession, study).join(counts, ["period", "county", "age_group"], "left")
    return grid.withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))


def missing_population(pop: DataFrame, study: Study = DEFAULT_STUDY) -> list[str]:
    """Study counties without any population."""
    people = pop.where(F.col("county").isin(list(study.counties)) & (F.col("population") > 0))
    have = {r.county for r in people.select("county").distinct().collect()}
    return [c for c in study.sorted_counties if c not in have]


def county_age_panel(
    records: DataFrame,
    xwalk: DataFrame,
    lookup: DataFrame,
    acs: DataFrame,
    study: Study = DEFAULT_STUDY,
    check_population: bool = True,
) -> DataFrame:
    """Gap-free panel: period, epoch, county, age_group, label, n, population.

    Counts dated off the calendar drop out in the left join from the grid.
    With ``check_population`` a study county absent from the census is an error.
    """
    pop = population_table(acs, study).select("county", "age_group", "population")
    if check_population:
        missing = missing_population(pop, study)
        if missing:
            raise ValueError(f"study counties without population: {missing}")
    panel = case_grid(records, xwalk, lookup, study).join(F.broadcast(pop), ["county", "age_group"], "left")
    return panel.select(
        "period",
        "epoch",
        "county",
        "age_group",
        unit_label("county", "age_group").alias("label"),
        "n",
        F.coalesce("population", F.lit(0)).cast("long").alias("population"),
    )


def reporting_fraction(rates: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Weighted mean recording rate per group: sum(rate*weight)/sum(weight)."""
    agg = rates.groupBy("age_group").agg(
        F.sum(F.col("rate") * F.col("weight")).alias("_rw"), F.sum("weight").alias("_w")
    )
    return agg.select(
        "age_group",
        level_of("age_group", study.groups).alias("level"),
        F.when(F.col("_w") != 0, F.col("_rw") / F.col("_w")).alias("fraction"),
    )


def area_age_series(panel: DataFrame, rates: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Area-wide series per group: period, epoch, age_group, level, n, population, fraction."""
    series = panel.groupBy("period", "epoch", "age_group").agg(
        F.sum("n").cast("long").alias("n"), F.sum("population").cast("long").alias("population")
    )
    frac = reporting_fraction(rates, study).select("age_group", "fraction")
    return series.join(F.broadcast(frac), "age_group", "left").select(
        "period",
        "epoch",
        "age_group",
        level_of("age_group", study.groups).alias("level"),
        "n",
        "population",
        "fraction",
    )


def period_totals(panel: DataFrame) -> DataFrame:
    """Sum of n per period overall (null age_group) and per (period, age_group)."""
    return (
        panel.rollup("period", "age_group")
        .agg(F.sum("n").cast("long").alias("n"))
        .where(F.col("period").isNotNull())
    )


def high_burden_counties(panel: DataFrame, threshold: float = 500) -> DataFrame:
    """Monthly series of counties whose total over the window is above ``threshold``."""
    monthly = panel.groupBy("county", "period").agg(F.sum("n").cast("long").alias("n"))
    totals = monthly.groupBy("county").agg(F.sum("n").cast("long").alias("total")).where(F.col("total") > threshold)
    return monthly.join(F.broadcast(totals), "county", "inner").select("county", "period", "n", "total")


def annual_incidence(panel: DataFrame, n_months: int) -> DataFrame:
    """Average annual cases per 100,000 per unit and per county (null age_group)."""
    years = n_months / 12.0
    units = panel.groupBy("county", "age_group").agg(
        F.sum("n").cast("long").alias("cases"), F.max("population").cast("long").alias("population")
    )
    counties = units.groupBy("county").agg(
        F.sum("cases").cast("long").alias("cases"), F.sum("population").cast("long").alias("population")
    )
    both = units.unionByName(counties.withColumn("age_group", F.lit(None).cast("string")))
    return both.select(
        "county",
        "age_group",
        "cases",
        "population",
        safe_div(F.col("cases"), F.col("population") / 100000.0 * years).alias("incidence"),
    )


def count_range(panel: DataFrame) -> DataFrame:
    """min, max and number of zero cells per age group and overall (null age_group)."""
    return panel.rollup("age_group").agg(
        F.min("n").cast("long").alias("min_n"),
        F.max("n").cast("long").alias("max_n"),
        F.count(F.when(F.col("n") == 0, 1)).cast("long").alias("zero_cells"),
    )


def lagged_counts(panel: DataFrame) -> DataFrame:
    """Each cell with the same unit's count one month earlier (null in the first month).

    An equi-join on (unit, period - 1 month) keeps every unit's series spread
    over the cluster instead of sorting each series inside one task.
    """
    prev = panel.select(
        F.add_months("period", 1).alias("period"), "county", "age_group", F.col("n").alias("prev_n")
    )
    return panel.select("period", "county", "age_group", "n").join(prev, ["period", "county", "age_group"], "left")


def county_season_totals(panel: DataFrame) -> DataFrame:
    """Cases, peak calendar month and incidence per 100,000 per (season, county, age_group)."""
    seasonal = panel.select("period", "epoch", "county", "age_group", "n", "population").withColumn(
        "season", season_label("period")
    )
    top = F.max(F.struct(F.col("n"), (-F.col("epoch")).alias("neg_epoch"), F.col("period")))
    agg = seasonal.groupBy("season", "county", "age_group").agg(
        F.sum("n").cast("long").alias("cases"),
        top.alias("_top"),
        F.max("population").alias("_pop"),
    )
    return agg.select(
        "season",
        "county",
        "age_group",
        "cases",
        F.when(F.col("_top.n") > 0, F.month(F.col("_top.period"))).cast("int").alias("peak_month"),
        safe_div(F.col("cases"), F.col("_pop") / 100000.0).alias("incidence"),
    )


def study_report(panel: DataFrame, n_months: int) -> DataFrame:
    """Burden and season per county and age group, with 'all' for their sums.

    Returns cases, population, incidence (cases per year and 100,000; null without
    population), top_season (the season with most cases, the earliest on ties) and peak_month
    (of the annual wave in the monthly series), the last two null without cases.
    """
    keys = ["county", "age_group"]
    names = [F.when(F.grouping(k) == 1, F.lit("all")).otherwise(F.col(k)).alias(k) for k in keys]
    sums = [F.sum("n").cast("long").alias("n"), F.sum("population").cast("long").alias("population")]
    monthly = panel.groupingSets([("period", "epoch", *keys), ("period", "epoch", keys[0]), ("period", "epoch", keys[1]), ("period", "epoch")], "period", "epoch", *keys)
    monthly = reliable_checkpoint(monthly.agg(*sums, *[n.alias(f"{k}_name") for n, k in zip(names, keys)]).drop(*keys))
    monthly = monthly.withColumnsRenamed({f"{k}_name": k for k in keys})
    seasons = monthly.groupBy(*keys, season_label("period").alias("season")).agg(F.sum("n").alias("n"), F.max("population").alias("population"))
    totals = seasons.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("cases"), F.max("population").alias("population"), F.min(F.struct((-F.col("n")).alias("n"), "season")).alias("top")
    )
    peaks = fit_harmonic(monthly, keys).select(*keys, "peak_month")
    return totals.join(peaks, keys).select(
        *keys,
        "cases",
        "population",
        safe_div(F.col("cases"), F.col("population") / 100000.0 * (n_months / 12.0)).alias("incidence"),
        F.when(F.col("cases") > 0, F.col("top.season")).alias("top_season"),
        "peak_month",
    )


def top_zones_by_cases(
    records: DataFrame, xwalk: DataFrame, lookup: DataFrame, study: Study = DEFAULT_STUDY, k: int = 5
) -> DataFrame:
    """The ``k`` zones with most cases per study county (ties by zone), with their share."""
    stays = study_stays(records, study, require_known_band=True)
    by_zone = stays.groupBy("zip").agg(F.coalesce(F.sum("case"), F.lit(0)).cast("long").alias("cases"))
    zone_map = resolve_zone_county(xwalk, lookup, study.state).where(F.col("county").isin(list(study.counties)))
    zc = attach_county(by_zone, zone_map, "zip")
    w_all = Window.partitionBy("county")
    w_rank = Window.partitionBy("county").orderBy(F.col("cases").desc(), F.col("zip").asc())
    ranked = zc.select(
        "county",
        F.col("zip").alias("zone"),
        "cases",
        F.sum("cases").over(w_all).alias("_county_cases"),
        F.row_number().over(w_rank).cast("int").alias("rank"),
    ).where(F.col("rank") <= k)
    return ranked.select("county", "rank", "zone", "cases", safe_div(F.col("cases"), F.col("_county_cases")).alias("share"))


def ordered_preview(panel: DataFrame, study: Study = DEFAULT_STUDY, k: int = 6) -> DataFrame:
    """The first ``k`` panel rows by group level, county, period, numbered 1..k."""
    lvl = level_of("age_group", study.groups)
    top = panel.select("period", "county", "age_group", "n", lvl.alias("_lvl")).orderBy("_lvl", "county", "period").limit(k)
    w = Window.orderBy("_lvl", "county", "period")
    return top.select(F.row_number().over(w).cast("int").alias("position"), "period", "county", "age_group", "n")
