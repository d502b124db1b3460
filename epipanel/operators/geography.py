"""Zone-to-county resolution.

The crosswalk is many-to-many. Within one state a zone lying in one county maps
to it; a zone lying in several is settled by the primary-county lookup. A zone
always goes wholly to one county: counts are never apportioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.session import checked_broadcast


def state_crosswalk(xwalk: DataFrame, state: str) -> DataFrame:
    """Crosswalk rows of one state; the state filter comes before anything else."""
    return xwalk.where(F.col("state_fips") == F.lit(state))


def ambiguous_zones(xwalk: DataFrame, state: str = "36") -> DataFrame:
    """Zones of ``state`` the crosswalk places in more than one distinct county."""
    return (
        state_crosswalk(xwalk, state)
        .groupBy("zcta")
        .agg(F.count_distinct("county_name").alias("n_counties"))
        .where(F.col("n_counties") > 1)
    )


def resolve_zone_county(xwalk: DataFrame, lookup: DataFrame, state: str = "36") -> DataFrame:
    """One row per zone of ``state``: zone, county (may be null), ambiguous.

    One aggregate over the state's crosswalk finds each zone's distinct county
    count and its county; ambiguous zones take the lookup county instead (exact
    text match of zone and zipcode; no lookup row leaves the county null).
    """
    zones = (
        state_crosswalk(xwalk, state)
        .groupBy("zcta")
        .agg(F.count_distinct("county_name").alias("_n"), F.min("county_name").alias("_only"))
    )
    lk = lookup.select(F.col("zipcode").alias("_zip"), F.col("county").alias("_primary"))
    joined = zones.join(checked_broadcast(lk), zones.zcta == F.col("_zip"), "left")
    ambiguous = F.col("_n") > 1
    return joined.select(
        F.col("zcta").alias("zone"),
        F.when(ambiguous, F.col("_primary")).otherwise(F.col("_only")).alias("county"),
        ambiguous.alias("ambiguous"),
    )


def attach_county(df: DataFrame, zone_map: DataFrame, zone_col: str = "zip") -> DataFrame:
    """Inner join of ``df`` to its zone's county; unmapped zones and null counties drop.

    The zone map has one row per zone of a state, so it is broadcast after a
    size check; the large side (counts or stays) is never shuffled for this join.
    """
    zm = zone_map.where(F.col("county").isNotNull()).select(F.col("zone").alias("_zone"), "county")
    return df.join(checked_broadcast(zm), F.col(zone_col) == F.col("_zone"), "inner").drop("_zone")
