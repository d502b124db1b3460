"""Dated block lists against a plain look at every entry, with one host that has most of the rows."""

from __future__ import annotations

import datetime as dt

import numpy as np

from epipanel.llm import url_lists


def test_judgements_equal_a_plain_search(spark, small_partitions):
    # Made-up hosts below a listed domain; times are few, so many fall together.
    rng = np.random.default_rng(5)
    hosts = ["big.test", "a.big.test", "b.a.big.test", "small.test", "other.example", "x.other.example"]
    start = dt.datetime(2024, 1, 1)

    def moment():
        return start + dt.timedelta(hours=int(rng.integers(300)))

    entries = [(hosts[min(int(rng.zipf(1.6)), 5) - 1], moment(), bool(rng.random() < 0.5)) for _ in range(300)]
    entries += [(None, start, True), ("big.test", None, True), ("big.test", start, None)]
    captures = [(i, f"https://{hosts[min(int(rng.zipf(1.3)), 6) - 1]}/p{i}", moment()) for i in range(3000)]
    captures += [(9000, None, start), (9001, "no url", start), (9002, "http://big.test", None), (9003, "http://never.listed.net", start)]
    got = url_lists.judge_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "host string, listed_at timestamp, blocked boolean"),
    ).collect()

    def state(host, at):
        """Since when the host has been blocked without a break, or None."""
        days = sorted({t for h, t, b in entries if h == host and t and b is not None and t <= at})
        since = None
        for t in days:
            blocked = any(b for h, u, b in entries if h == host and u == t and b is not None)
            since = (since or t) if blocked else None
        return since

    assert len(got) == len(captures)
    for row in got:
        found = None
        if row.url and "://" in row.url and row.fetched_at:
            labels = row.url.split("/")[2].split(".")
            above = [".".join(labels[i:]) for i in range(len(labels))]
            found = next(((h, s) for h in above if (s := state(h, row.fetched_at))), None)
        assert (row.blocked, row.listed_host, row.listed_since) == (found is not None, *(found or (None, None)))
