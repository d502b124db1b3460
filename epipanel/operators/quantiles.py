"""Exact grouped quantiles without holding a group in one task.

Each round counts, per group and search interval, how many values fall in each
of ``buckets`` equal-width sub-intervals (a map-side partially aggregated
shuffle whose size is groups x buckets, not rows). The bucket holding each
target rank becomes the next interval. Once an interval holds at most
``finish_at`` values, or a single distinct value, those few values are ranked
directly. Sub-intervals are equally wide in the values and in their logarithms by
turns, so values spread over many orders of magnitude take few passes too. Rounds
go on until every rank has its value.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epipanel.session import checked_broadcast, reliable_checkpoint


def _halved(v: Column) -> Column:
    """Half the value, so that differences never overflow."""
    return v / 2


def _magnitude(v: Column) -> Column:
    """A rising function of the value that is even in orders of magnitude on both sides of 0."""
    return F.when(v == 0, F.lit(0.0)).otherwise(F.signum(v) * (F.ln(F.abs(v)) + 750))


def _rank_targets(stats: DataFrame, keys: list[str], probs: Sequence[float], rule: str) -> DataFrame:
    """``stats`` (keys, n, lo, hi) with p, rank0, rank1, frac: zero-based order statistics each quantile needs."""
    rows = []
    for p in probs:
        if rule == "linear":
            pos = F.lit(float(p)) * (F.col("n") - 1)
            r0 = F.floor(pos)
            rows.append(stats.select(*keys, "n", "lo", "hi", F.lit(float(p)).alias("p"), r0.cast("long").alias("rank0"),
                                     F.ceil(pos).cast("long").alias("rank1"), (pos - r0).alias("frac")))
        else:  # nearest rank: smallest value with at least p of the values at or below it
            r = F.greatest(F.ceil(F.lit(float(p)) * F.col("n")) - 1, F.lit(0)).cast("long")
            rows.append(stats.select(*keys, "n", "lo", "hi", F.lit(float(p)).alias("p"), r.alias("rank0"), r.alias("rank1"),
                                     F.lit(0.0).alias("frac")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: DataFrame,
    buckets: int = 1024,
    finish_at: int = 20_000,
) -> DataFrame:
    """Value of zero-based ``rank`` per group for every row of ``ranks`` (keys, rank, lo, hi).

    ``lo``/``hi`` start as the group's min and max. Where ``ranks`` also has ``size``, the
    number of values from ``lo`` to ``hi``, small groups need no counting. Returns keys, rank, v.
    """
    keys = list(keys)
    data = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    size = F.col("size") if "size" in ranks.columns else F.lit(None)
    state = ranks.select(*keys, "rank", "lo", "hi", size.cast("long").alias("size"), F.lit(0).cast("long").alias("below"))
    small = F.coalesce(F.col("size") <= finish_at, F.lit(False)) | (F.col("lo") == F.col("hi"))
    settled: list[DataFrame] = []
    for scale in cycle((_halved, _magnitude)):
        # Each round's state is checkpointed, so plans stay one round deep.
        state = reliable_checkpoint(state)
        settled.append(state.where(small))
        open_ = state.where(~small)
        if open_.isEmpty():
            break
        # Larger intervals: count their values by bucket and move to the bucket holding the rank.
        intervals = open_.select(*keys, "lo", "hi").distinct()
        inside = data.join(checked_broadcast(intervals), keys).where((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi")))
        low = scale(F.col("lo"))
        width = scale(F.col("hi")) - low
        bucket = F.when(width > 0, F.least(F.floor((scale(F.col("_v")) - low) / width * buckets), F.lit(buckets - 1))).otherwise(0)
        counts = inside.groupBy(*keys, "lo", "hi", bucket.cast("int").alias("b")).agg(
            F.count(F.lit(1)).alias("cnt"), F.min("_v").alias("bmin"), F.max("_v").alias("bmax")
        )
        cw = Window.partitionBy(*keys, "lo", "hi").orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cum = counts.withColumn("cum", F.sum("cnt").over(cw)).withColumn("before", F.col("cum") - F.col("cnt"))
        state = open_.join(cum, [*keys, "lo", "hi"]).where(
            (F.col("rank") >= F.col("below") + F.col("before")) & (F.col("rank") < F.col("below") + F.col("cum"))
        ).select(
            *keys, "rank", F.col("bmin").alias("lo"), F.col("bmax").alias("hi"), F.col("cnt").alias("size"),
            (F.col("below") + F.col("before")).alias("below"),
        )
    found = reduce(DataFrame.unionByName, settled)
    single = found.where(F.col("lo") == F.col("hi")).select(*keys, "rank", F.col("lo").alias("v"))
    # Intervals of few values: one pass ranks the values of all of them.
    few = found.where(F.col("lo") != F.col("hi")).select(*keys, "rank", "lo", "hi", "below")
    cand = data.join(checked_broadcast(few), keys).where((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi")))
    w = Window.partitionBy(*keys, "rank").orderBy("_v")
    picked = cand.withColumn("_pos", F.row_number().over(w) - 1 + F.col("below")).where(
        F.col("_pos") == F.col("rank")
    ).select(*keys, "rank", F.col("_v").alias("v"))
    return single.unionByName(picked)


def grouped_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    rule: str = "linear",
    names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per group with one column per quantile.

    ``rule='linear'`` interpolates between order statistics at position p (n - 1);
    ``rule='nearest'`` is the smallest value with at least p of the group at or below it.
    """
    keys = list(keys)
    names = list(names) if names else [f"q{p}" for p in probs]
    stats = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi")
    )
    targets = _rank_targets(stats, keys, probs, rule).persist()
    interval = ["lo", "hi", F.col("n").alias("size")]
    ranks = (
        targets.select(*keys, F.col("rank0").alias("rank"), *interval)
        .unionByName(targets.select(*keys, F.col("rank1").alias("rank"), *interval))
        .distinct()
    )
    stat = order_statistics(df, keys, value, ranks).persist()
    s0 = stat.select(*keys, F.col("rank").alias("rank0"), F.col("v").alias("v0"))
    s1 = stat.select(*keys, F.col("rank").alias("rank1"), F.col("v").alias("v1"))
    q = targets.join(s0, [*keys, "rank0"]).join(s1, [*keys, "rank1"]).select(
        *keys, "p", (F.col("v0") + F.col("frac") * (F.col("v1") - F.col("v0"))).alias("q")
    )
    label = F.create_map(*[x for p, nm in zip(probs, names) for x in (F.lit(float(p)), F.lit(nm))])
    named = q.withColumn("_name", F.element_at(label, F.col("p")))
    return named.groupBy(*keys).pivot("_name", names).agg(F.first("q"))
