"""Compare a Spark result with DuckDB SQL over the same input tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "case_records",
    "zone_county_xwalk",
    "zip_lookup",
    "acs_estimates",
    "county_hops",
    "contact_rates",
    "county_shapes",
    "reporting_rates",
    "posterior_draws",
    "infection_counts",
    "sampler_runs",
)


def data_dir(name: str) -> str:
    """A data folder under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((str(k), _norm(x, digits)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def duck_rows(root: str, sql: str, digits: int = 6):
    con = duck(root)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    return names, sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def assert_matches(df, root: str, sql: str, digits: int = 6) -> None:
    names, expected = duck_rows(root, sql, digits)
    assert list(df.columns) == names, (df.columns, names)
    got = spark_rows(df, digits)
    assert len(got) == len(expected), (len(got), len(expected))
    bad = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not bad, bad[:5]
