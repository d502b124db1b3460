"""Panel queries against their reference SQL, on the regular tables and on the odd copy
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_matches, data_dir
from pyspark.sql import functions as F

from epipanel.operators.harmonic import fit_harmonic
from epipanel.operators.nowcast import nowcast
from epipanel.plans import panel as P
from epipanel.plans import panel_sql as S
from epipanel.session import run_dir
from epipanel.sources import tables

QUERIES = [
    "case_flag",
    "recode_age_group",
    "count_cases_by_zone",
    "record_quality_report",
    "load_lag_profile",
    "ambiguous_zones",
    "resolve_zone_county_map",
    "rollup_county",
    "rollup_age_group",
    "key_domains",
    "decode_census_bands",
    "build_population_table",
    "population_by_group",
    "share_within_county",
    "share_of_total",
    "parse_unit_label",
    "build_county_age_panel",
    "build_area_age_series",
    "period_totals",
    "high_burden_counties",
    "annual_incidence",
    "count_range",
    "lagged_counts",
    "incidence_map",
    "pivot_wide_panel",
    "series_vectors",
    "ordered_panel_preview",
    "county_season_totals",
    "top_zones_by_cases",
    "reporting_fraction",
    "co_diagnoses",
    "nowcast_late_cases",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, folder, name):
    root = data_dir(folder)
    df = getattr(P, name)(spark, root)
    assert_matches(df, root, getattr(S, name.upper()))


def test_study_report(spark):
    root = data_dir("sf0.01")
    path = f"{run_dir(spark, 'report_panel')}/panel"
    report = P.study_report(spark, root, path=path)
    assert_matches(report.drop("peak_month"), root, S.STUDY_REPORT)
    again = P.study_report(spark, root, stored=spark.read.parquet(path))
    rows = sorted(report.collect())
    assert rows == sorted(again.collect()) and len(rows) == 50
    # The wave of the sums over all counties peaks as the area-wide series does.
    area = P.build_area_age_series(spark, root).select(F.lit("all").alias("county"), "age_group", "epoch", "n", "population")
    peaks = {r.age_group: r.peak_month for r in fit_harmonic(area, ["county", "age_group"]).collect()}
    assert {r.age_group: r.peak_month for r in rows if r.county == "all" and r.age_group != "all"} == pytest.approx(peaks)


def test_nowcast_ignores_what_is_loaded_later(spark):
    records = tables(spark, data_dir("odd")).case_records
    cutoff = dt.date(2012, 3, 1)
    rows = {(r.admit_month, r.age_group): r for r in nowcast(records, cutoff).collect()}
    known = nowcast(records.where(F.col("loaded_at") < F.lit(cutoff)), cutoff).collect()
    assert known and all(rows[r.admit_month, r.age_group].expected == pytest.approx(r.expected) for r in known)
    assert all(r.final == r.observed for r in known)
    assert any(r.final > r.observed for r in rows.values())
