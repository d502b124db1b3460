"""Model fits recover planted parameters from data the tests simulate."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from epipanel.operators import harmonic


def _months(n: int) -> list[dt.date]:
    out, y, m = [], 2004, 7
    for _ in range(n):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def test_harmonic_fit_recovers_peak(spark):
    rng = np.random.default_rng(3)
    rows = []
    planted = {"a": (7.0, 1.2), "b": (2.5, 0.8)}
    for name, (peak, amp) in planted.items():
        phase = 2 * math.pi * peak / 12
        for j in range(1, 121):
            lam = 1e5 * math.exp(-8.0 + amp * math.cos(2 * math.pi * j / 12 - phase))
            rows.append((name, "g", j, int(rng.poisson(lam)), 100000))
    # A series without cases has no estimate.
    rows += [("empty", "g", j, 0, 100000) for j in range(1, 121)]
    df = spark.createDataFrame(rows, "county string, age_group string, epoch int, n long, population long")
    out = {r.county: r for r in harmonic.fit_harmonic(df, ["county", "age_group"]).collect()}
    for name, (peak, amp) in planted.items():
        assert out[name].converged
        assert out[name].peak_month == pytest.approx(peak, abs=0.15)
        assert out[name].amplitude == pytest.approx(amp, abs=0.1)
        assert out[name].b0 == pytest.approx(-8.0, abs=0.1)
    assert out["empty"].b0 is None and not out["empty"].converged


def test_harmonic_sampler_mixes_and_finds_the_peak(spark):
    # A made-up monthly series with a planted peak at 6.6 months and cell noise.
    from epipanel.operators import draws

    rng = np.random.default_rng(4)
    j = np.arange(1, 121)
    lam = 1e5 * np.exp(-7.5 + np.cos(2 * math.pi * j / 12 - 2 * math.pi * 0.55) + rng.normal(0, 0.2, len(j)))
    rows = [("x", "g", int(e), int(n), 100000, 1.0) for e, n in zip(j, rng.poisson(lam))]
    series = spark.createDataFrame(rows, "county string, age_group string, epoch int, n long, population long, fraction double")
    d = harmonic.sample_posterior(series, chains=4, iters=3000, warmup=1000, thin=5, seed=7, model="jags")
    assert d.where("param like 'phi[%'").count() == 4 * 400 * 120
    d = d.where("param not like 'phi[%'").select("model", F.col("age_group").alias("series"), "param", "chain", "iter", "value").cache()
    gr = {r.param: r.psrf for r in draws.gelman_rubin(d, later_half=False).collect()}
    assert gr["trans"] < 1.1 and gr["beta0"] < 1.1 and gr["beta1"] < 1.1, gr
    peak = d.where(F.col("param") == "trans").select(F.avg(draws.peak_month()).alias("p")).first().p
    assert peak == pytest.approx(0.55 * 12, abs=0.3)
