"""Queries on a panel stored once, and the search for the best contact power."""

from __future__ import annotations

import math

import pytest
from oracle import data_dir, spark_rows

from epipanel.plans import panel, weights
from epipanel.session import run_dir


def test_queries_on_a_stored_panel(spark):
    root, path = data_dir("sf0.001"), run_dir(spark, "stored_panel")
    panel.build_county_age_panel(spark, root, path=path)
    stored = spark.read.parquet(path)
    for query in (panel.annual_incidence, panel.period_totals, weights.epidemic_pressure, weights.model_loglik_fixed):
        assert spark_rows(query(spark, root, stored=stored)) == spark_rows(query(spark, root))
