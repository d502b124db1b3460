"""Chain diagnostics on thinned draws, and quantiles of widely spread values."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from test_numeric import _ess_reference as ess_reference
from epipanel.operators import draws
from epipanel.operators.quantiles import grouped_quantiles


def test_thinned_draws_give_the_same_diagnostics(spark):
    # Made-up chains with some autocorrelation, numbered 1, 2, ... and as every fifth iteration after 1,000.
    rng = np.random.default_rng(3)
    rows = []
    for chain in range(1, 4):
        x = 0.0
        for i in range(1, 201):
            x = 0.5 * x + rng.normal()
            rows.append(("m", "s", "p", chain, i, float(x)))
    plain = spark.createDataFrame(rows, "model string, series string, param string, chain int, iter int, value double")
    thinned = plain.withColumn("iter", F.col("iter") * 5 + 1000)
    for diagnose in (draws.gelman_rubin, draws.running_gelman_rubin, draws.effective_sample_size):
        a, b = (sorted(map(tuple, diagnose(d).collect())) for d in (plain, thinned))
        assert len(a) == len(b) > 0
        for x, y in zip(a, b):
            assert x == pytest.approx(y)
    assert draws.gelman_rubin(thinned).first().draws == 100


def test_quantiles_of_values_over_600_orders_of_magnitude(spark):
    # 30,000 made-up values are too many to rank at once, and equal widths alone would hardly part them.
    values = 10.0 ** np.linspace(-300, 300, 30_001)
    df = spark.createDataFrame([("g", float(v)) for v in values], "k string, v double")
    got = grouped_quantiles(df, ["k"], "v", [0.25, 0.5], rule="nearest", names=["a", "b"]).first()
    assert (got.a, got.b) == (values[7500], values[15000])


DRAWS = "model string, series string, param string, chain int, iter int, value double"


def test_running_diagnostic_reaches_the_longest_chain(spark):
    rng = np.random.default_rng(1)
    rows = [("m", "s", "p", chain, i + 1, float(rng.normal())) for chain, n in ((1, 400), (2, 300), (3, 100)) for i in range(n)]
    table = spark.createDataFrame(rows, DRAWS)
    got = {r.cutoff: r.psrf for r in draws.running_gelman_rubin(table).collect()}
    assert min(got) == 50 and max(got) == 400 and len(got) == 50
    for cutoff in (50, 400, sorted(got)[20]):
        assert got[cutoff] == pytest.approx(draws.gelman_rubin(table.where(F.col("iter") <= cutoff)).first().psrf)


def test_report_of_sampler_runs(spark):
    rng = np.random.default_rng(2)
    rows = [(1, chain, 10 * i, *map(float, rng.normal(size=4))) for chain, n in ((1, 90), (2, 60)) for i in range(n)]
    rows += [(2, 1, i, 0.5, 800.0, -800.0, float("nan") if i else 1.0) for i in range(3)]  # one chain, far draws, a missing value
    table = spark.createDataFrame(rows, "run_id long, chain int, iter int, trans_1 double, trans_2 double, trans_3 double, trans_4 double")
    got = {(r.run_id, r.age_group): r for r in draws.run_report(table).collect()}
    assert len(got) == 8
    first = got[1, "5-19"]
    long = [("m", "s", "p", r[1], r[2], r[4]) for r in rows if r[0] == 1 and r[2] < 600]
    months = [12 / (1 + np.exp(-r[4])) for r in rows if r[0] == 1]
    assert (first.chains, first.draws) == (2, 150)
    assert first.psrf == pytest.approx(draws.gelman_rubin(spark.createDataFrame(long, DRAWS), later_half=False).first().psrf)
    assert [first.mean_peak, first.q025, first.q50, first.q975] == pytest.approx([np.mean(months), *np.quantile(months, [0.025, 0.5, 0.975])])
    assert [tuple(got[2, g])[2:] for g in ("5-19", "20-59", "60 above")] == [(1, 3, None, 12, 12, 12, 12), (1, 3, None, 0, 0, 0, 0), (1, 3, *[None] * 5)]
    assert {(r.level, r.month) for r in draws.runs_long(table).where("run_id = 2 and level in (2, 3)").collect()} == {(2, 12.0), (3, 0.0)}


def test_effective_sample_size_of_long_chains_that_do_not_mix(spark):
    # Made-up chains: those of "apart" stay at different levels, so thousands of lags count; those of "mixed" agree.
    rng = np.random.default_rng(4)
    parts = [
        pd.DataFrame({"model": "m", "series": series, "param": "p", "chain": chain, "iter": range(1, 18_004), "value": rng.normal(shift * chain, 1, 18_003)})
        for series, shift in (("apart", 9), ("mixed", 0))
        for chain in (1, 2)
    ]
    rows = pd.concat(parts)
    table = spark.createDataFrame(rows, DRAWS)
    want = {series: ess_reference(part) for series, part in rows.groupby("series")}
    for blocks in ({}, {"block": 1024}):
        got = {r.series: (r.ess, r.split_rhat) for r in draws.effective_sample_size(table, **blocks).collect()}
        assert got == {series: pytest.approx(figures, rel=1e-9) for series, figures in want.items()}
