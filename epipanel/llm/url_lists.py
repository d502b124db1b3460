"""Blocking captured pages by lists that change over time.

A list is a log of dated entries: a host is blocked on one day and perhaps
allowed again later. Entries become intervals of validity, and a capture is
judged by the entries in force when it was fetched, not by today's list.

Intervals and captures are sorted together by host and time, in ranges of about
equal size, and the last interval is carried forward to the captures after it. A range
also says what it ends with, for captures at the start of the next one. So a host with very
many captures or entries is spread over tasks like any other, and each row is read once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epipanel.session import checked_broadcast, run_dir, write_table


def host_of(url: Column) -> Column:
    """Lower-cased host of a URL, without user, port and final dot; null if there is none."""
    host = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#\s]+?)\.?(?:[:/?#\s]|$)", 1)
    return F.when(host != "", host)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``host`` with each time it was blocked: ``since`` and ``until`` (null: still).

    ``entries`` has ``host``, ``listed_at`` and ``blocked``. Of a host's entries of
    one moment, a blocking one wins; entries without host, moment or decision are
    left out, and repeated decisions are merged.
    """
    by_time = Window.partitionBy("host").orderBy("listed_at")
    dated = entries.select(F.lower(F.trim("host")).alias("host"), "listed_at", "blocked").dropna()
    changes = dated.groupBy("host", "listed_at").agg(F.bool_or("blocked").alias("blocked"))
    changes = changes.withColumn("before", F.lag("blocked", 1, False).over(by_time)).where("blocked <> before")
    return changes.withColumn("until", F.lead("listed_at").over(by_time)).where("blocked").select("host", F.col("listed_at").alias("since"), "until")


def _carried(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Captures with the last interval before them, from rows sorted by host and time.

    A capture is ``early`` if its host may have intervals in the range before. The last
    row, without ``own``, is the range's last host with its last interval.
    """
    first = host = None
    since, until = None, None  # last interval of the current host
    for batch in batches:
        if not batch.num_rows:
            continue
        hosts = batch.column("host").to_numpy(zero_copy_only=False)
        first = hosts[0] if first is None else first
        if hosts[0] != host:
            since = until = None
        rows = np.arange(len(hosts))
        change = np.append(True, hosts[1:] != hosts[:-1])
        begin = np.maximum.accumulate(np.where(change, rows, 0))
        entry = batch.column("own").is_null().to_numpy(zero_copy_only=False)
        last = np.maximum.accumulate(np.where(entry, rows, -1))
        # Place 0 holds what came before the batch, place 1 nothing.
        place = np.where(last >= begin, last + 2, np.where(begin == 0, 0, 1))
        values = [pa.concat_arrays([pa.array([before, None], pa.int64()), batch.column(name)]) for before, name in ((since, "at"), (until, "until"))]
        found = [v.take(pa.array(place)) for v in values]
        early = pa.array(found[0].is_null().to_numpy(zero_copy_only=False) & (hosts == first))
        every = pa.record_batch([batch.column("host"), batch.column("own"), batch.column("at"), *found, early], ["host", "own", "at", "since", "until", "early"])
        yield every.filter(pa.array(~entry))
        host, since, until = hosts[-1], found[0][-1].as_py(), found[1][-1].as_py()
    if host is not None:
        yield pa.RecordBatch.from_pylist([{"host": host, "own": None, "at": None, "since": since, "until": until, "early": False}], every.schema)


def as_of(moments: DataFrame, intervals: DataFrame) -> DataFrame:
    """Each moment with the last interval of its host that began by then, if any.

    ``moments`` has host, own and at, ``intervals`` host, at (their start) and until, all times in
    microseconds. Returns host, own, at, since and until.
    """
    both = intervals.select("host", F.lit(None).cast("string").alias("own"), "at", "until").unionByName(
        moments.select("host", "own", "at", F.lit(None).cast("long").alias("until"))
    )
    order = ["host", "at", F.col("own").isNotNull(), "own"]
    ranged = both.repartitionByRange(*order).sortWithinPartitions(*order)
    carried = ranged.mapInArrow(_carried, "host string, own string, at long, since long, until long, early boolean")
    stored = write_table(carried.withColumn("part", F.spark_partition_id()), run_dir(moments.sparkSession, "judged_moments"))
    # What each range begins with: the last interval that any range before it has of the host.
    before = Window.partitionBy("host").orderBy("part")
    last = F.last(F.when(F.col("since").isNotNull(), F.struct("since", "until")), ignorenulls=True).over(before)
    ends = stored.where("own is null").select("host", (F.lead("part", 1).over(Window.orderBy("part"))).alias("part"), last.alias("left"))
    found = stored.where("own is not null").join(checked_broadcast(ends), ["host", "part"], "left")
    return found.select("host", "own", "at", *[F.when(F.col("early"), F.col(f"left.{c}")).otherwise(F.col(c)).alias(c) for c in ("since", "until")])


def judge_captures(captures: DataFrame, entries: DataFrame, key: str = "page_id") -> DataFrame:
    """Whether each capture was blocked when it was fetched, and by which entry.

    ``captures`` has ``key``, ``url`` and ``fetched_at``; other columns are
    ignored. An entry covers its host and all hosts below it. Returns a row per
    capture: ``key``, ``url``, ``fetched_at``, ``blocked``, and of the most specific
    entry in force ``listed_host`` and ``listed_since``. A capture without a host or
    a fetch time is not blocked.

    Each distinct host and moment is judged once, and only under hosts that are listed.
    """
    seen = captures.select(key, "url", "fetched_at", host_of(F.col("url")).alias("own"), F.unix_micros(F.col("fetched_at").cast("timestamp")).alias("at"))
    start, end = (F.unix_micros(F.col(c).cast("timestamp")) for c in ("since", "until"))
    intervals = validity_intervals(entries).select("host", start.alias("at"), end.alias("until"))
    intervals = write_table(intervals, run_dir(captures.sparkSession, "validity_intervals"))
    labels = F.split("own", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    moments = seen.select("own", "at").dropna().distinct().select("own", "at", F.explode(above).alias("host"))
    listed = moments.join(checked_broadcast(intervals.select("host").distinct()), "host", "left_semi")
    judged = (
        as_of(listed, intervals)
        .where("since is not null and (until is null or at < until)")
        .groupBy("own", "at")
        .agg(F.max(F.struct(F.length("host").alias("length"), "host", "since")).alias("entry"))
    )
    since = F.timestamp_micros("entry.since").cast(entries.schema["listed_at"].dataType)
    return seen.join(judged, ["own", "at"], "left").select(
        key, "url", "fetched_at", F.col("entry").isNotNull().alias("blocked"), F.col("entry.host").alias("listed_host"), since.alias("listed_since")
    )
