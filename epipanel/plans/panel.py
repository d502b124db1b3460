"""Queries from stay records to the county x age panel and its reports.

Each function takes a Spark session and the folder holding the input tables and
returns a DataFrame. Study parameters default to the study the library serves.
Queries on the panel build it from the records, or use the panel ``stored`` earlier
by ``build_county_age_panel`` if it is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions.cases import level_of
from epipanel.functions.cases import recode_age_group as group_of_band
from epipanel.functions.labels import before_first, label_county, label_group, strip_suffix, unit_label
from epipanel.operators import disclosure, geography, nowcast, panel, population, records, reshape, zones
from epipanel.session import run_dir, write_table
from epipanel.sources import tables
from epipanel.study import DEFAULT_STUDY, Study


def _panel(spark: SparkSession, root: str, study: Study, stored: DataFrame | None) -> DataFrame:
    if stored is not None:
        return stored
    t = tables(spark, root)
    return panel.county_age_panel(t.case_records, t.zone_county_xwalk, t.zip_lookup, t.acs_estimates, study)


# Records -------------------------------------------------------------------


def case_flag(spark: SparkSession, root: str) -> DataFrame:
    """Every input row with its three-valued case flag."""
    return records.flag_cases(tables(spark, root).case_records)


def recode_age_group(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Every input row with its study age group and level."""
    return records.recode_records(tables(spark, root).case_records, study)


def count_cases_by_zone(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Cases and stays per admission month, zone and age band over the study seasons."""
    return records.count_cases_by_zone(tables(spark, root).case_records, study)


def record_quality_report(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Raw rows per admission month and problem kind."""
    t = tables(spark, root)
    zones = t.zone_county_xwalk.select(F.col("zcta").alias("zone"))
    return records.quality_problems(t.case_records, zones, study)


def load_lag_profile(spark: SparkSession, root: str, late_days: int = 180) -> DataFrame:
    """Arrival delay of stays per season: median, 95th percentile and late counts."""
    return records.load_lag_profile(tables(spark, root).case_records, late_days)


# Geography -----------------------------------------------------------------


def ambiguous_zones(spark: SparkSession, root: str, state: str = "36") -> DataFrame:
    """Zones of one state lying in more than one county."""
    return geography.ambiguous_zones(tables(spark, root).zone_county_xwalk, state)


def resolve_zone_county_map(spark: SparkSession, root: str, state: str = "36") -> DataFrame:
    """One county per zone of a state; the zone-to-county table is written and read back."""
    t = tables(spark, root)
    zm = geography.resolve_zone_county(t.zone_county_xwalk, t.zip_lookup, state)
    return write_table(zm, f"{run_dir(spark, 'zone_county_map')}/zone_county")


def rollup_county(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Cases per month, study county and record age band."""
    t = tables(spark, root)
    by_zone = records.count_cases_by_zone(t.case_records, study)
    zm = geography.resolve_zone_county(t.zone_county_xwalk, t.zip_lookup, study.state).where(
        F.col("county").isin(list(study.counties))
    )
    return (
        geography.attach_county(by_zone, zm, "zip")
        .groupBy("admit_month", "county", "age_band")
        .agg(F.sum("n").cast("long").alias("n"))
    )


def rollup_age_group(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Area-wide cases per month and study age group (null group kept), with level."""
    rc = rollup_county(spark, root, study)
    grp = group_of_band("age_band", study.band_to_group)
    return (
        rc.groupBy("admit_month", grp.alias("age_group"))
        .agg(F.sum("n").cast("long").alias("n"))
        .select("admit_month", "age_group", level_of("age_group", study.groups).alias("level"), "n")
    )


def key_domains(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Distinct counties and age groups seen in the rollups, with position and count."""
    from pyspark.sql import Window

    counties = rollup_county(spark, root, study).select(F.col("county").alias("value")).where(
        F.col("value").isNotNull()
    ).distinct()
    groups = rollup_age_group(spark, root, study).select(F.col("age_group").alias("value")).where(
        F.col("value").isNotNull()
    ).distinct()
    wc = Window.orderBy("value")
    c = counties.select(
        F.lit("county").alias("dimension"),
        "value",
        F.row_number().over(wc).cast("int").alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("size"),
    )
    lvl = level_of("value", study.groups)
    wg = Window.orderBy(lvl)
    g = groups.select(
        F.lit("age_group").alias("dimension"),
        "value",
        F.row_number().over(wg).cast("int").alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("size"),
    )
    return c.unionByName(g)


# Population ----------------------------------------------------------------


def decode_census_bands(spark: SparkSession, root: str, state: str = "36") -> DataFrame:
    """Population per county and five-year band, both sexes summed."""
    return population.decode_census_bands(tables(spark, root).acs_estimates, state)


def build_population_table(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Population per county and group with county totals and shares, written and read back."""
    pop = population.population_table(tables(spark, root).acs_estimates, study)
    return write_table(pop, f"{run_dir(spark, 'population')}/population")


def population_by_group(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Population per (county, group), per group over the study counties, and overall."""
    return population.population_by_group(tables(spark, root).acs_estimates, study)


def share_within_county(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Each group's share of its county's population, for every county of the state."""
    return population.population_table(tables(spark, root).acs_estimates, study)


def share_of_total(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Each study unit's share of the whole study population (the endemic offset)."""
    return population.share_of_total(tables(spark, root).acs_estimates, study).select(
        "county", "age_group", "population", "e", "log_e"
    )


def parse_unit_label(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Census names split into county and short name; unit labels composed and parsed back."""
    names = tables(spark, root).acs_estimates.select("name").distinct()
    county = before_first("name", ", ")
    per = names.select(
        "name",
        county.alias("county"),
        strip_suffix(county, " County").alias("short"),
        F.explode(F.array(*[F.lit(g) for g in study.groups])).alias("_g"),
    )
    label = unit_label("county", "_g")
    return per.select(
        "name",
        "county",
        "short",
        label.alias("label"),
        label_county(label).alias("parsed_county"),
        label_group(label).alias("parsed_group"),
    )


# Panel ---------------------------------------------------------------------


def build_county_age_panel(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY, path: str | None = None) -> DataFrame:
    """The gap-free month x county x group panel, written partitioned by age group."""
    p = _panel(spark, root, study, None)
    return write_table(p, path or f"{run_dir(spark, 'county_age_panel')}/panel", partition_by=["age_group"])


def study_report(
    spark: SparkSession, root: str, study: Study = DEFAULT_STUDY, path: str | None = None, stored: DataFrame | None = None
) -> DataFrame:
    """Burden and season per county and age group from a stored panel.

    Without ``stored`` the panel is first built from the records and written to ``path``,
    from where it can be taken as ``stored`` later.
    """
    return panel.study_report(build_county_age_panel(spark, root, study, path) if stored is None else stored, study.n_months)


def build_area_age_series(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY, stored: DataFrame | None = None) -> DataFrame:
    """Area-wide monthly series per group with population and reporting fraction, written."""
    t = tables(spark, root)
    s = panel.area_age_series(_panel(spark, root, study, stored), t.reporting_rates, study)
    return write_table(s, f"{run_dir(spark, 'area_age_series')}/series")


def period_totals(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY, stored: DataFrame | None = None) -> DataFrame:
    """Monthly totals overall and per group as one grouping-sets result."""
    return panel.period_totals(_panel(spark, root, study, stored))


def high_burden_counties(
    spark: SparkSession, root: str, threshold: float = 500, study: Study = DEFAULT_STUDY,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Monthly series of counties whose total is strictly above ``threshold``."""
    return panel.high_burden_counties(_panel(spark, root, study, stored), threshold)


def annual_incidence(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY, stored: DataFrame | None = None) -> DataFrame:
    """Average annual cases per 100,000 per unit and per county."""
    return panel.annual_incidence(_panel(spark, root, study, stored), study.n_months)


def count_range(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY, stored: DataFrame | None = None) -> DataFrame:
    """Smallest and largest monthly cell and zero cells, per group and overall."""
    return panel.count_range(_panel(spark, root, study, stored))


def lagged_counts(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY, stored: DataFrame | None = None) -> DataFrame:
    """Each panel cell with the previous month's count of its unit."""
    return panel.lagged_counts(_panel(spark, root, study, stored))


def incidence_map(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY, stored: DataFrame | None = None) -> DataFrame:
    """Study counties x groups with shapes, population and annual incidence."""
    t = tables(spark, root)
    inc = panel.annual_incidence(_panel(spark, root, study, stored), study.n_months).where(F.col("age_group").isNotNull())
    shapes = t.county_shapes.select(F.col("county_name").alias("county"), "rings")
    return inc.join(F.broadcast(shapes), "county", "left").select("county", "age_group", "rings", "population", "incidence")


def pivot_wide_panel(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY, stored: DataFrame | None = None) -> DataFrame:
    """The panel as one row per month with a label -> count map."""
    return reshape.pivot_wide(_panel(spark, root, study, stored))


def series_vectors(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY, stored: DataFrame | None = None) -> DataFrame:
    """One count vector and population per county series and per area-wide group series."""
    p = _panel(spark, root, study, stored)
    area = p.groupBy("epoch", "age_group").agg(
        F.sum("n").cast("long").alias("n"), F.sum("population").cast("long").alias("population")
    ).withColumn("county", F.lit("all"))
    both = p.select("county", "age_group", "epoch", "n", "population").unionByName(
        area.select("county", "age_group", "epoch", "n", "population")
    )
    return reshape.series_vectors(both, ["county", "age_group"])


def ordered_panel_preview(spark: SparkSession, root: str, k: int = 6, study: Study = DEFAULT_STUDY, stored: DataFrame | None = None) -> DataFrame:
    """The first ``k`` panel rows in group-level, county, month order."""
    return panel.ordered_preview(_panel(spark, root, study, stored), study, k)


def county_season_totals(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY, stored: DataFrame | None = None) -> DataFrame:
    """Cases, peak month and incidence per season, county and group."""
    return panel.county_season_totals(_panel(spark, root, study, stored))


def co_diagnoses(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Diagnosis codes that occur more often with the infection than without, per age group."""
    return records.co_diagnoses(tables(spark, root).case_records, study)


def nowcast_late_cases(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2013, 1, 1), study: Study = DEFAULT_STUDY) -> DataFrame:
    """Final case counts of recent months, estimated at ``cutoff`` from how late records used to arrive."""
    return nowcast.nowcast(tables(spark, root).case_records, cutoff, study)


def zone_risk(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """All patient zones by the chance that a stay is a case, allowing for age group and time of year."""
    return zones.zone_risk(tables(spark, root).case_records, study)


def publishable_panel(
    spark: SparkSession, root: str, limit: int = 10, study: Study = DEFAULT_STUDY, path: str | None = None, stored: DataFrame | None = None
) -> DataFrame:
    """The monthly panel with its sums for publication, written without counts from 1 to ``limit`` and all that would give them away."""
    if stored is None:
        t = tables(spark, root)
        stored = panel.case_grid(t.case_records, t.zone_county_xwalk, t.zip_lookup, study)
    shown = disclosure.publishable(stored, study.sorted_counties, study.groups, limit)
    return write_table(shown, path or f"{run_dir(spark, 'publishable_panel')}/table")


def top_zones_by_cases(spark: SparkSession, root: str, k: int = 5, study: Study = DEFAULT_STUDY) -> DataFrame:
    """The zones with most cases in each study county, with their share of the county."""
    t = tables(spark, root)
    return panel.top_zones_by_cases(t.case_records, t.zone_county_xwalk, t.zip_lookup, study, k)


def reporting_fraction(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Weighted mean recording rate per age group."""
    return panel.reporting_fraction(tables(spark, root).reporting_rates, study)
