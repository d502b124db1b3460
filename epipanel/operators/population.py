"""Census denominators: five-year bands, population per county and group, shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.functions.census import band_group, code_band_table, county_of_name
from epipanel.functions.mathx import safe_div
from epipanel.study import DEFAULT_STUDY, Study


def decode_census_bands(acs: DataFrame, state: str = "36") -> DataFrame:
    """Population per (county, band 1..18) of one state, both sexes summed.

    Variables outside the 46 sex-by-age band codes (totals included) drop out
    in the inner join with the broadcast code table.
    """
    spark = acs.sparkSession
    rows = acs.where(F.col("geoid").startswith(state)).select("name", "variable", "estimate")
    coded = rows.join(code_band_table(spark), "variable", "inner")
    return coded.groupBy(county_of_name("name").alias("county"), "band").agg(
        F.sum("estimate").cast("long").alias("population")
    )


def population_table(acs: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """One row per county of the state and group (all four groups, 0 when absent).

    Columns: county, age_group, population, county_population, share.
    """
    bands = decode_census_bands(acs, study.state)
    by_group = bands.groupBy("county", band_group("band").alias("age_group")).agg(
        F.sum("population").cast("long").alias("population")
    )
    counties = (
        acs.where(F.col("geoid").startswith(study.state)).select(county_of_name("name").alias("county")).distinct()
    )
    grid = counties.select("county", F.explode(F.array(*[F.lit(g) for g in study.groups])).alias("age_group"))
    full = grid.join(by_group, ["county", "age_group"], "left").select(
        "county", "age_group", F.coalesce("population", F.lit(0)).cast("long").alias("population")
    )
    w = Window.partitionBy("county")
    full = full.withColumn("county_population", F.sum("population").over(w).cast("long"))
    return full.withColumn("share", safe_div(F.col("population"), F.col("county_population")))


def study_units(spark, study: Study = DEFAULT_STUDY) -> DataFrame:
    """The study's (county, age_group) units with zero-based indices g and r."""
    counties = study.sorted_counties
    rows = [(c, g, gi, ri) for ri, c in enumerate(counties) for gi, g in enumerate(study.groups)]
    return spark.createDataFrame(rows, "county string, age_group string, g int, r int")


def unit_population(acs: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Population of each study unit (0 for a study county absent from the census)."""
    pop = population_table(acs, study).select("county", "age_group", "population")
    units = study_units(acs.sparkSession, study)
    return units.join(F.broadcast(pop), ["county", "age_group"], "left").select(
        "county", "age_group", "g", "r", F.coalesce("population", F.lit(0)).cast("long").alias("population")
    )


def share_of_total(acs: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Each study unit's share e of the whole study population, with ln(e)."""
    up = unit_population(acs, study)
    total = up.agg(F.sum("population").alias("_total"))
    # The one-row total is broadcast to every unit.
    out = up.join(F.broadcast(total), how="cross")
    e = safe_div(F.col("population"), F.col("_total"))
    return out.select(
        "county",
        "age_group",
        "g",
        "r",
        "population",
        e.alias("e"),
        F.when(e > 0, F.log(e)).alias("log_e"),
    )


def population_by_group(acs: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Population at three grains: (county, group) for every county of the state;
    (null, group) and (null, null) over the study counties."""
    pop = population_table(acs, study).select("county", "age_group", "population")
    in_study = pop.where(F.col("county").isin(list(study.counties)))
    per_group = in_study.groupBy("age_group").agg(F.sum("population").cast("long").alias("population"))
    overall = in_study.agg(F.sum("population").cast("long").alias("population"))
    return (
        pop.unionByName(per_group.select(F.lit(None).cast("string").alias("county"), "age_group", "population"))
        .unionByName(
            overall.select(
                F.lit(None).cast("string").alias("county"), F.lit(None).cast("string").alias("age_group"), "population"
            )
        )
    )
