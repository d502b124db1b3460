"""Curating records: repeated rows, every reason for quarantine, and the report."""

from __future__ import annotations

import datetime as dt

from epipanel.operators.ingest import curate, problems
from epipanel.session import run_dir
from epipanel.sources.schemas import CASE_RECORDS


def test_curated_quarantine_and_report(spark):
    july, day = dt.date(2004, 7, 1), dt.datetime(2004, 9, 1)

    def row(record_id, zone="10001", band="5-19", season="2004/05", month=july, rsv=1, prim=0, loaded=day):
        return (record_id, zone, band, season, month, rsv, prim, ["a", "a", "b"], loaded)

    rows = [
        row(1), row(1), row(1, zone=" 10002 ", loaded=dt.datetime(2005, 1, 1)),
        row(2, season=None, rsv=None, prim=None),
        row(3, zone=None), row(4, zone="123"), row(5, band="5-19 "), row(6, month=dt.date(2004, 7, 2)), row(7, season="2003/04", band=None),
        row(8, rsv=0), row(8, rsv=0),
    ]
    names = ["record_id", "zip", "age_band", "season", "admit_month", "rsv", "rsv_prim", "dx_codes", "loaded_at"]
    records = spark.createDataFrame([dict(zip(names, r)) for r in rows], CASE_RECORDS)
    out = curate(records, run_dir(spark, "ingest_test"))
    good = {r.record_id: r for r in out.curated.collect()}
    assert set(good) == {1, 2, 8}
    assert (good[1].zip, good[1].case_flag, good[1].n_dx, good[1].loaded_at) == ("10002", 1, 3, dt.datetime(2005, 1, 1))
    assert (good[2].season, good[2].case_flag, good[8].case_flag) == (None, None, 0)
    assert {r.record_id: r.reason for r in out.quarantine.collect()} == {
        3: "zip_missing", 4: "zip_not_five_digits", 5: "age_band_unknown", 6: "admit_month_not_first", 7: "age_band_unknown,season_mismatch",
    }
    assert out.report.first().asDict() == {"read": 11, "kept": 3, "repeated": 3, "quarantined": 5}


def test_reasons_are_compiled_with_the_stage(spark):
    rows = [(None, None, None, dt.date(2004, 7, 2)), (" 10001", "5-19", "2004/05", dt.date(2004, 7, 1))]
    records = spark.createDataFrame(rows, "zip string, age_band string, season string, admit_month date")
    found = records.select(problems(records).alias("why"))
    assert [r.why for r in found.collect()] == ["zip_missing,age_band_unknown,admit_month_not_first", ""]
    # Functions on array entries run outside the code that Spark compiles for a stage.
    assert "lambda" not in found._jdf.queryExecution().executedPlan().toString()
