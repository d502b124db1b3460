"""Numerical checks: brute-force references for diagnostics, quantiles and special
functions, and small worked cases with known answers."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from oracle import data_dir
from pyspark.sql import functions as F

from epipanel.functions import mathx
from epipanel.functions.cases import case_flag
from epipanel.operators import contacts, draws, quantiles, spatial, transmission
from epipanel.plans import draws as Dq


def _split_halves(g: pd.DataFrame, warmup: float = 0.5):
    hi = g.iter.max()
    g = g[g.iter > np.floor(hi * warmup)]
    halves = []
    for _, gc in g.groupby("chain"):
        x = gc.sort_values("iter").value.to_numpy()
        h = len(x) // 2
        halves += [x[:h], x[h:]]
    return halves


def _ess_reference(g: pd.DataFrame) -> tuple[float, float]:
    halves = _split_halves(g)
    n = min(len(h) for h in halves)
    means = np.array([h.mean() for h in halves])
    w = np.mean([h.var(ddof=1) for h in halves])
    vplus = (n - 1) * w / n + means.var(ddof=1)
    rho = []
    for k in range(max(len(h) for h in halves)):
        ac = np.mean([np.dot(h[: len(h) - k] - h.mean(), h[k:] - h.mean()) / len(h) for h in halves if k < len(h)])
        rho.append(1.0 if k == 0 else 1 - (w - ac) / vplus)
    total = 0.0
    for j in range(0, len(rho) - 1, 2):
        if rho[j] + rho[j + 1] < 0:
            break
        total += rho[j] + rho[j + 1]
    return len(halves) * n / (-1 + 2 * total), math.sqrt(vplus / w)


def test_effective_sample_size_matches_brute_force(spark):
    root = data_dir("sf0.01")
    got = Dq.effective_sample_size(spark, root).toPandas().set_index(["model", "series", "param"])
    d = pd.read_parquet(f"{root}/posterior_draws.parquet")
    for key, g in d.groupby(["model", "series", "param"]):
        ess, rhat = _ess_reference(g)
        assert got.loc[key, "ess"] == pytest.approx(ess, rel=1e-9)
        assert got.loc[key, "split_rhat"] == pytest.approx(rhat, rel=1e-9)


def _psrf(chains: list[np.ndarray]) -> float:
    m, n = len(chains), min(len(c) for c in chains)
    chains = [c[:n] for c in chains]
    xbar = np.array([c.mean() for c in chains])
    s2 = np.array([c.var(ddof=1) for c in chains])
    w = s2.mean()
    b = n * xbar.var(ddof=1)
    v = (n - 1) * w / n + (1 + 1 / m) * b / n
    var_v = (
        (n - 1) ** 2 * s2.var(ddof=1) / m
        + (1 + 1 / m) ** 2 * 2 * b * b / (m - 1)
        + 2 * (n - 1) * (1 + 1 / m) * (n / m) * (np.cov(s2, xbar**2)[0, 1] - 2 * xbar.mean() * np.cov(s2, xbar)[0, 1])
    ) / n**2
    d = 2 * v * v / var_v
    return math.sqrt((d + 3) / (d + 1) * v / w)


def test_running_gelman_rubin_matches_brute_force(spark):
    root = data_dir("sf0.01")
    got = Dq.running_gelman_rubin(spark, root).toPandas()
    d = pd.read_parquet(f"{root}/posterior_draws.parquet")
    assert len(got) > 0
    for r in got.sample(20, random_state=1).itertuples():
        g = d[(d.model == r.model) & (d.series == r.series) & (d.param == r.param)]
        lower = (1 + r.cutoff) // 2
        chains = [
            gc[(gc.iter > lower) & (gc.iter <= r.cutoff)].sort_values("iter").value.to_numpy() for _, gc in g.groupby("chain")
        ]
        assert r.psrf == pytest.approx(_psrf(chains), rel=1e-9)


def test_gelman_rubin_worked_example(spark):
    # Two made-up chains (1, 2, 3, 4) and (3, 4, 5, 6) without halving.
    rows = [("m", "s", "p", c, i + 1, float(v)) for c, vals in ((1, (1, 2, 3, 4)), (2, (3, 4, 5, 6))) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "model string, series string, param string, chain int, iter int, value double")
    out = draws.gelman_rubin(df, later_half=False).first()
    assert out["psrf"] == pytest.approx(2.060600, abs=1e-6)
    assert (out["chains"], out["draws"]) == (2, 4)


@pytest.mark.parametrize("rule", ["linear", "nearest"])
def test_exact_quantiles_match_numpy(spark, rule):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(size=3000), np.full(500, 0.25), rng.integers(0, 5, 800).astype(float)])
    keys = rng.integers(0, 3, len(vals))
    df = spark.createDataFrame(pd.DataFrame({"k": keys, "v": vals}))
    probs = (0.025, 0.25, 0.5, 0.95, 1.0)
    got = quantiles.grouped_quantiles(df, ["k"], "v", probs, rule=rule, names=["a", "b", "c", "d", "e"]).toPandas()
    # A tiny finishing size forces several refinement rounds.
    small = quantiles.order_statistics(
        df, ["k"], "v",
        df.groupBy("k").agg(F.min("v").alias("lo"), F.max("v").alias("hi")).select("k", F.lit(1000).cast("long").alias("rank"), "lo", "hi"),
        buckets=4, finish_at=10,
    ).toPandas()
    for k, g in pd.DataFrame({"k": keys, "v": vals}).groupby("k"):
        srt = np.sort(g.v.to_numpy())
        method = "linear" if rule == "linear" else "inverted_cdf"
        want = np.quantile(srt, probs, method=method)
        row = got[got.k == k].iloc[0]
        assert [row[c] for c in "abcde"] == pytest.approx(list(want), abs=1e-12)
        assert small[small.k == k].v.iloc[0] == srt[1000]


def test_column_lgamma_and_likelihoods(spark):
    df = spark.createDataFrame([(v,) for v in (0.01, 0.5, 1.0, 3.0, 12.5, 400.0)], "x double")
    got = [r[0] for r in df.select(mathx.lgamma("x")).collect()]
    assert got == pytest.approx([math.lgamma(v) for v in (0.01, 0.5, 1.0, 3.0, 12.5, 400.0)], abs=1e-10)
    one = spark.range(1)
    pois = one.select(mathx.poisson_logpmf(F.lit(3.0), F.log(F.lit(2.0)))).first()[0]
    nb = one.select(mathx.negbin_logpmf(F.lit(3.0), F.lit(2.0), F.lit(0.5))).first()[0]
    assert pois == pytest.approx(-1.712318, abs=1e-6)
    assert nb == pytest.approx(-2.079442, abs=1e-6)


def test_case_flag_three_valued(spark):
    rows = [(1, 0), (0, 1), (1, 1), (0, 0), (1, None), (0, None), (None, None), (2, 0)]
    df = spark.createDataFrame(rows, "rsv int, rsv_prim int")
    got = [r[0] for r in df.select(case_flag()).collect()]
    assert got == [1, 1, 1, 0, 1, None, None, 0]


def test_phase_transform_is_finite(spark):
    df = spark.createDataFrame([(0.0,), (1000.0,), (-1000.0,)], "v double")
    got = [r[0] for r in df.select(draws.peak_month("v")).collect()]
    assert got == pytest.approx([6.0, 12.0, 0.0])


def test_haversine_one_degree(spark):
    d = spark.range(1).select(mathx.haversine_m(F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(0.0))).first()[0]
    assert d == pytest.approx(111319.49, abs=0.01)


def test_power_law_kernel(spark):
    df = spark.createDataFrame([(h,) for h in range(6)], "hops int")
    got = [r[0] for r in df.select(spatial.power_law(F.col("hops") + 1, 2.0, 5)).orderBy(F.lit(1)).collect()]
    assert sorted(got, reverse=True) == pytest.approx([1, 1 / 4, 1 / 9, 1 / 16, 1 / 25, 0])


def test_matrix_power_worked_example():
    m = np.array([[0.75, 0.25], [0.25, 0.75]])
    diag = [contacts.matrix_power(m, k)[0, 0] for k in (0.0, 0.5, 1.0, 2.0)]
    assert diag == pytest.approx([1.0, 0.8535534, 0.75, 0.625], abs=1e-7)
    p = contacts.matrix_power(np.array([[0.5, 0.3, 0.2], [0.1, 0.6, 0.3], [0.3, 0.1, 0.6]]), 0.7)
    assert p.sum(axis=1) == pytest.approx([1, 1, 1])


def test_pressure_worked_example(spark):
    # Made-up line of counties A - B - C, two groups, rho = 2.
    hops = spark.createDataFrame(
        [(a, b, abs(i - j)) for i, a in enumerate("ABC") for j, b in enumerate("ABC")], "src_county string, dst_county string, hops int"
    )
    kern = transmission.normalise_kernel(transmission.distance_kernel(hops, ["A", "B", "C"], 2.0, 5))
    mix = transmission.normalise_mixing(
        spark.createDataFrame([("g1", "g1", 0.75), ("g1", "g2", 0.25), ("g2", "g1", 0.4), ("g2", "g2", 0.6)], "src_group string, dst_group string, share double")
    )
    vals = spark.createDataFrame([("A", "g1", 49.0), ("B", "g2", 6.0)], "county string, age_group string, x double")
    got = {(r.county, r.age_group): r.y for r in transmission.spread(vals, kern, mix).collect()}
    assert [got[(c, "g1")] for c in "ABC"] == pytest.approx([27.4, 8.35, 3.4], abs=1e-9)
    assert [got[(c, "g2")] for c in "ABC"] == pytest.approx([9.6, 4.65, 1.6], abs=1e-9)
    assert sum(got.values()) == pytest.approx(55.0)


def _random_transmission(spark, seed: int):
    """A made-up kernel over four counties (one pair out of reach), mixing over three groups and unit factors."""
    rng = np.random.default_rng(seed)
    counties, groups = ["a", "b", "c", "d"], ["g0", "g1", "g2"]
    d = rng.uniform(0.1, 1.0, (4, 4))
    d[0, 3] = d[3, 0] = 0.0
    np.fill_diagonal(d, 1.0)
    dn = d / d.sum(axis=1, keepdims=True)
    c = rng.uniform(0.0, 2.0, (3, 3))
    cn = c / c.sum(axis=1, keepdims=True)
    phi = rng.uniform(0.05, 0.6, (4, 3))
    kernel = spark.createDataFrame(
        [(counties[i], counties[j], int(i != j), float(d[i, j]), float(dn[i, j])) for i in range(4) for j in range(4)],
        "src_county string, dst_county string, hops int, d double, dn double",
    )
    mix = spark.createDataFrame(
        [(groups[i], groups[j], float(cn[i, j])) for i in range(3) for j in range(3)], "src_group string, dst_group string, c double"
    )
    ph = spark.createDataFrame(
        [(counties[r], groups[g], float(phi[r, g])) for r in range(4) for g in range(3)], "county string, age_group string, phi double"
    )
    # Dense M(u, s) = phi_u * dn(county_s, county_u) * cn(group_s, group_u), units ordered (county, group).
    m = np.zeros((12, 12))
    for ru in range(4):
        for gu in range(3):
            for rs in range(4):
                for gs in range(3):
                    m[ru * 3 + gu, rs * 3 + gs] = phi[ru, gu] * dn[rs, ru] * cn[gs, gu]
    return ph, kernel, mix, groups, float(np.max(np.abs(np.linalg.eigvals(m))))


@pytest.mark.parametrize("seed", [1, 2])
def test_spectral_radius_matches_dense_eigenvalues(spark, seed):
    ph, kernel, mix, groups, want = _random_transmission(spark, seed)
    assert transmission.spectral_radius(ph, kernel, mix, groups) == pytest.approx(want, rel=1e-9)


def test_spectral_radius_reports_when_it_does_not_settle(spark):
    ph, kernel, mix, groups, _ = _random_transmission(spark, 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        transmission.spectral_radius(ph, kernel, mix, groups, block=2, max_steps=4)


def test_quantiles_read_the_values_three_times(spark):
    # Evenly spread, so that one count by bucket leaves few enough values to rank; a null group has no quantiles.
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    df = spark.range(30_000).selectExpr("if(id < 10, null, 'g') k", "double(id) v").mapInArrow(counted, "k string, v double")
    got = quantiles.grouped_quantiles(df, ["k"], "v", [0.25, 0.5], rule="nearest", names=["a", "b"]).collect()
    assert [tuple(r) for r in got] == [("g", 7507.0, 15004.0)]
    assert reads.value == 90_000
