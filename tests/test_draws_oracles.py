"""Draws queries against reference SQL, at the default pooling and at a short warm-up
that leaves draws in the pool on the small tables."""

from __future__ import annotations

import pytest
from oracle import assert_matches, data_dir

from epipanel.plans import draws as D
from epipanel.plans import draws_sql as S

POOLED = ["pool_draws", "posterior_summary", "peak_timing", "draw_histogram", "draw_boxplot", "draw_density", "draws_wide"]


@pytest.mark.parametrize("burn,thin", [(None, 10), (10, 2)])
@pytest.mark.parametrize("name", POOLED)
def test_pooled_queries(spark, name, burn, thin):
    root = data_dir("sf0.01")
    df = getattr(D, name)(spark, root, burn=burn, thin=thin)
    sql = getattr(S, f"{name}_sql")(burn=burn, thin=thin)
    assert_matches(df, root, sql, digits=6)
    assert not df.isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gelman_rubin(spark, folder):
    root = data_dir(folder)
    assert_matches(D.gelman_rubin(spark, root).drop("upper"), root, S.gelman_rubin_sql(), digits=6)


def test_draws_long(spark):
    root = data_dir("sf0.01")
    assert_matches(D.draws_long(spark, root), root, S.DRAWS_LONG, digits=9)
