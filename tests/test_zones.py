"""Zone comparison against one fit of all parameters together, and hidden counts against linear algebra."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from oracle import data_dir

from epipanel.operators import disclosure, zones
from epipanel.plans import panel
from epipanel.study import DEFAULT_STUDY

RECORDS = "record_id long, zip string, age_band string, admit_month date, rsv int, rsv_prim int"


def whole_fit(stays, cases, x):
    """All zone effects and shared parameters by Newton's method on one large matrix; ratios and errors."""
    z, c = stays.shape
    design = np.hstack([np.repeat(np.eye(z), c, axis=0), np.tile(x, (z, 1))])
    n, k, beta = stays.ravel(), cases.ravel(), np.zeros(z + x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        information = design.T @ ((n * p * (1 - p))[:, None] * design)
        beta += np.linalg.solve(information, design.T @ (k - n * p))
    weights = np.zeros(len(beta))
    weights[:z] = stays.sum(1) / stays.sum()
    contrast = np.eye(z, len(beta)) - weights
    covariance = np.linalg.inv(information)
    return np.exp(contrast @ beta), np.sqrt(np.einsum("zi,ij,zj->z", contrast, covariance, contrast))


def made_up(seed, bands, zips=12, n=3000):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        zone, band, month = int(rng.integers(zips)), int(rng.integers(len(bands))), int(rng.integers(1, 13))
        chance = 1 / (1 + np.exp(1 - 0.2 * (zone - 5) - 0.3 * band - np.cos(month / 2)))
        rows.append((i, f"{zone:05d}", bands[band], dt.date(2010, month, 1), int(rng.random() < chance), 0))
    return rows


def test_zones_equal_one_large_fit(spark):
    rows = made_up(1, list(DEFAULT_STUDY.bands))
    odd = [(9001, "only cases", "5-19", dt.date(2010, 1, 1), 1, 1), (9002, "none", "5-19", dt.date(2010, 1, 1), 0, 0)]
    dropped = [(9003, None, "5-19", dt.date(2010, 1, 1), 1, 1), (9004, "gone", "5-19", dt.date(2010, 1, 1), None, 0), (9005, "gone", None, dt.date(2010, 1, 1), 1, 1)]
    table = spark.createDataFrame(rows + odd + dropped + rows[:500], RECORDS)
    got = {r.zip: r for r in zones.zone_risk(table).collect()}
    assert tuple(got.pop("only cases"))[1:] == (1, 1, None, None) and tuple(got.pop("none"))[1:] == (1, 0, None, None)
    stays, cases = np.zeros((12, 48)), np.zeros((12, 48))
    for _, zone, band, month, case, _ in rows:
        cell = int(zone), DEFAULT_STUDY.groups.index(DEFAULT_STUDY.band_to_group[band]) * 12 + month.month - 1
        stays[cell] += 1
        cases[cell] += case
    ratio, se = whole_fit(stays, cases, zones.shared_design(4))
    assert sorted(got) == [f"{i:05d}" for i in range(12)]
    for i, zone in enumerate(sorted(got)):
        assert (got[zone].stays, got[zone].cases) == (stays[i].sum(), cases[i].sum())
        assert (got[zone].ratio, got[zone].se) == pytest.approx((ratio[i], se[i]), rel=1e-6)


def test_zones_without_a_unique_fit(spark):
    table = spark.createDataFrame(made_up(2, ["5-19", "60 above"]), RECORDS)  # two groups have no stays
    assert {(r.ratio, r.se) for r in zones.zone_risk(table).collect()} == {(None, None)}
    assert zones.zone_risk(spark.createDataFrame([], RECORDS)).collect() == []


def determined(hidden):
    """Hidden cells with one solution, from the null space of all sums."""
    rows, columns = hidden.shape
    sign = np.ones((rows, columns))
    sign[-1] *= -1
    sign[:, -1] *= -1
    cells = np.argwhere(hidden)
    equations = np.zeros((rows + columns, len(cells)))
    for i, (r, c) in enumerate(cells):
        equations[r, i] = -1 if c == columns - 1 else 1
        equations[rows + c, i] = -1 if r == rows - 1 else 1
    _, size, axes = np.linalg.svd(equations)
    free = axes[(size > 1e-9).sum() :]
    out = np.zeros_like(hidden)
    out[tuple(cells.T)] = np.abs(free).max(0, initial=0) < 1e-9
    return out


def test_hidden_counts(spark):
    root = data_dir("sf0.01")
    table = panel.publishable_panel(spark, root).toPandas()
    true = panel.build_county_age_panel(spark, root).toPandas()
    assert len(table) == 6000
    for month, cells in table[table.period < dt.date(2005, 1, 1)].groupby("period"):
        shown = cells.pivot(index="county", columns="age_group", values="n")
        shown = shown.loc[[*DEFAULT_STUDY.sorted_counties, "all"], [*DEFAULT_STUDY.groups, "all"]].to_numpy(float)
        counts = true[true.period == month].pivot(index="county", columns="age_group", values="n")
        counts = counts.loc[DEFAULT_STUDY.sorted_counties, list(DEFAULT_STUDY.groups)].to_numpy()
        counts = np.vstack([counts, counts.sum(0)])
        counts = np.hstack([counts, counts.sum(1, keepdims=True)])
        hidden, small = np.isnan(shown), (counts >= 1) & (counts <= 10)
        assert (shown[~hidden] == counts[~hidden]).all() and (hidden | ~small).all()
        assert not (determined(hidden) & small).any()
        for r, c in np.argwhere(hidden & ~small):
            fewer = hidden.copy()
            fewer[r, c] = False
            assert (determined(fewer) & small).any()


def test_a_lone_small_count_needs_company():
    table = np.array([[4, 30, 25, 40, 99], [50, 60, 70, 80, 260], [54, 90, 95, 120, 359]])
    hidden = disclosure.hide_small(table, 10)
    assert hidden[0, 0] and hidden.sum() == 4 and hidden[0].sum() == 2
    assert not disclosure.hide_small(table * 20, 10).any()
