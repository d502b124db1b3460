"""Weight, geometry, design and scoring queries against their dense reference SQL."""

from __future__ import annotations

import pytest
from oracle import assert_matches, data_dir

from epipanel.plans import weights as W
from epipanel.plans import weights_sql as S

QUERIES = [
    "contact_block_sum",
    "mixing_scenarios",
    "county_centroids",
    "haversine_pairs",
    "inverse_distance_weights",
    "power_law_weights",
    "per_hop_weights",
    "grouped_power_law",
    "expand_unit_neighbours",
    "build_transmission_weights",
    "epidemic_pressure",
    "model_loglik_fixed",
    "fitted_components",
    "indicator_design",
    "seasonal_design",
    "harmonic_score",
]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, name):
    root = data_dir("sf0.01")
    digits = 3 if name in ("haversine_pairs",) else 6
    assert_matches(getattr(W, name)(spark, root), root, getattr(S, name.upper()), digits=digits)
