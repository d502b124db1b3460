"""Declared schemas of the input tables. Tables are read with these, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

VERTEX = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
RINGS = T.ArrayType(T.ArrayType(VERTEX))

CASE_RECORDS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("zip", T.StringType()),
        T.StructField("age_band", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("admit_month", T.DateType()),
        T.StructField("rsv", T.IntegerType()),
        T.StructField("rsv_prim", T.IntegerType()),
        T.StructField("dx_codes", T.ArrayType(T.StringType())),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

ZONE_COUNTY_XWALK = T.StructType(
    [
        T.StructField("zcta", T.StringType()),
        T.StructField("county_name", T.StringType()),
        T.StructField("county_fips", T.StringType()),
        T.StructField("state_fips", T.StringType()),
    ]
)

ZIP_LOOKUP = T.StructType(
    [
        T.StructField("zipcode", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)

ACS_ESTIMATES = T.StructType(
    [
        T.StructField("geoid", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("variable", T.StringType()),
        T.StructField("estimate", T.LongType()),
        T.StructField("moe", T.LongType()),
    ]
)

COUNTY_HOPS = T.StructType(
    [
        T.StructField("src_county", T.StringType()),
        T.StructField("dst_county", T.StringType()),
        T.StructField("hops", T.IntegerType()),
    ]
)

CONTACT_RATES = T.StructType(
    [
        T.StructField("src_band", T.IntegerType()),
        T.StructField("dst_band", T.IntegerType()),
        T.StructField("contacts", T.DoubleType()),
    ]
)

COUNTY_SHAPES = T.StructType(
    [
        T.StructField("county_name", T.StringType()),
        T.StructField("geoid", T.StringType()),
        T.StructField("rings", RINGS),
    ]
)

REPORTING_RATES = T.StructType(
    [
        T.StructField("age_group", T.StringType()),
        T.StructField("sub_band", T.StringType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

POSTERIOR_DRAWS = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("series", T.StringType()),
        T.StructField("param", T.StringType()),
        T.StructField("chain", T.IntegerType()),
        T.StructField("iter", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
    ]
)

INFECTION_COUNTS = T.StructType(
    [
        T.StructField("infection_id", T.LongType()),
        T.StructField("period", T.DateType()),
        T.StructField("county", T.StringType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)

SAMPLER_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("chain", T.IntegerType()),
        T.StructField("iter", T.IntegerType()),
        *[T.StructField(f"trans_{i}", T.DoubleType()) for i in range(1, 5)],
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "case_records": CASE_RECORDS,
    "zone_county_xwalk": ZONE_COUNTY_XWALK,
    "zip_lookup": ZIP_LOOKUP,
    "acs_estimates": ACS_ESTIMATES,
    "county_hops": COUNTY_HOPS,
    "contact_rates": CONTACT_RATES,
    "county_shapes": COUNTY_SHAPES,
    "reporting_rates": REPORTING_RATES,
    "posterior_draws": POSTERIOR_DRAWS,
    "infection_counts": INFECTION_COUNTS,
    "sampler_runs": SAMPLER_RUNS,
}
