"""Transmission weights between units and the epidemic pressure they carry.

The normalised weight from source unit (g', r') to destination (g, r) factorises:

    w = [C(g', g) / sum_g C(g', g)] * [d(r', r) / sum_r d(r', r)]

so pressure is computed in two join-and-sum stages: last month's counts spread
over county edges first, then mix over groups through a broadcast G x G table.
That touches T * (E * G + R * G^2) rows instead of the dense T * E * G^2, and the
unit-by-unit matrix is never materialised. ``unit_weights`` exists as an output
table only; model scoring and fitting go through the factorised form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.functions.mathx import safe_div
from epipanel.operators.spatial import power_law, unit_pairs, within
from epipanel.session import reliable_checkpoint
from epipanel.study import GROUPS


def distance_kernel(hops: DataFrame, counties: Sequence[str], rho: float = 2.0, maxlag: int = 5) -> DataFrame:
    """Power-law kernel d(src, dst) = (hops + 1)^-rho within ``maxlag`` orders, else 0."""
    e = within(hops, counties)
    return e.select("src_county", "dst_county", "hops", power_law(F.col("hops") + 1, rho, maxlag).alias("d"))


def normalise_kernel(kernel: DataFrame) -> DataFrame:
    """Each source county's kernel divided by its sum over destinations (column ``dn``)."""
    w = Window.partitionBy("src_county")
    return kernel.withColumn("dn", safe_div(F.col("d"), F.sum("d").over(w)))


def normalise_mixing(mix: DataFrame, value: str = "share") -> DataFrame:
    """Group mixing (src_group, dst_group, ``value``) with each source row summing to 1 (column ``c``)."""
    w = Window.partitionBy("src_group")
    return mix.select("src_group", "dst_group", F.col(value).alias("_v")).withColumn(
        "c", safe_div(F.col("_v"), F.sum("_v").over(w))
    ).drop("_v")


def unit_weights(kernel_n: DataFrame, mix_n: DataFrame, groups: Sequence[str] = GROUPS) -> DataFrame:
    """Normalised weight for every ordered pair of units (zero weights included)."""
    pairs = unit_pairs(kernel_n.select("src_county", "dst_county", "hops", "dn"), groups)
    joined = pairs.join(F.broadcast(mix_n), ["src_group", "dst_group"], "left")
    return joined.select(
        "src_county",
        "src_group",
        "dst_county",
        "dst_group",
        "hops",
        (F.coalesce("c", F.lit(0.0)) * F.coalesce("dn", F.lit(0.0))).alias("weight"),
    )


def spread(values: DataFrame, kernel_n: DataFrame, mix_n: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum over sources s of w(s -> u) * x_s, for every destination unit u and ``keys`` value.

    ``values`` has columns ``keys``, county, age_group, x. Returns ``keys``,
    county, age_group, y. Stage one spreads over county edges, stage two mixes
    groups through the broadcast G x G table.
    """
    keys = list(keys)
    edges = kernel_n.where(F.col("dn") > 0).select("src_county", "dst_county", "dn")
    src = values.select(*keys, F.col("county").alias("src_county"), F.col("age_group").alias("src_group"), "x")
    stage1 = (
        src.join(edges, "src_county")
        .groupBy(*keys, "src_group", "dst_county")
        .agg(F.sum(F.col("dn") * F.col("x")).alias("s"))
    )
    mix = F.broadcast(mix_n.where(F.col("c") > 0).select("src_group", "dst_group", "c"))
    stage2 = (
        stage1.join(mix, "src_group")
        .groupBy(*keys, "dst_county", "dst_group")
        .agg(F.sum(F.col("c") * F.col("s")).alias("y"))
    )
    return stage2.select(*keys, F.col("dst_county").alias("county"), F.col("dst_group").alias("age_group"), "y")


def self_weights(kernel_n: DataFrame, mix_n: DataFrame) -> DataFrame:
    """w(u -> u) per unit: county self kernel times group self mixing."""
    k = kernel_n.where(F.col("src_county") == F.col("dst_county")).select(F.col("src_county").alias("county"), "dn")
    m = mix_n.where(F.col("src_group") == F.col("dst_group")).select(F.col("src_group").alias("age_group"), "c")
    return k.join(F.broadcast(m), how="cross").select("county", "age_group", (F.col("dn") * F.col("c")).alias("w_self"))


def epidemic_pressure(panel: DataFrame, kernel_n: DataFrame, mix_n: DataFrame) -> DataFrame:
    """Pressure on every unit from the second panel month on, split into within and between.

    Columns: period, county, age_group, pressure, within, between.
    """
    prev = panel.select(F.add_months("period", 1).alias("period"), "county", "age_group", F.col("n").cast("double").alias("x"))
    total = spread(prev, kernel_n, mix_n, ["period"]).withColumnRenamed("y", "pressure")
    first = panel.agg(F.min("period").alias("_first"))
    dests = panel.join(F.broadcast(first), how="cross").where(F.col("period") > F.col("_first")).select(
        "period", "county", "age_group"
    )
    selfw = self_weights(kernel_n, mix_n)
    own = prev.join(selfw, ["county", "age_group"]).select(
        "period", "county", "age_group", (F.col("w_self") * F.col("x")).alias("within")
    )
    out = dests.join(total, ["period", "county", "age_group"], "left").join(own, ["period", "county", "age_group"], "left")
    p = F.coalesce("pressure", F.lit(0.0))
    w = F.coalesce("within", F.lit(0.0))
    return out.select("period", "county", "age_group", p.alias("pressure"), w.alias("within"), (p - w).alias("between"))


def spectral_radius(
    phi: DataFrame,
    kernel_n: DataFrame,
    mix_n: DataFrame,
    groups: Sequence[str] = GROUPS,
    tol: float = 1e-9,
    block: int = 4,
    max_steps: int = 4000,
) -> float:
    """Largest |eigenvalue| of M(u, s) = phi_u * w(s -> u) by power iteration.

    ``phi`` has columns county, age_group, phi (non-negative). The unit matrix is
    never built: a county's values for all groups are columns of one row, so a
    step is one join over county edges and one sum, after which the groups mix in
    expressions. Each ``block`` of steps ends in a checkpoint. For a non-negative
    matrix the growth of the vector's sum converges to the spectral radius by a
    steady factor, so three estimates in a row tell the limit (Aitken's method).
    Raises an error if that has not settled to ``tol`` after ``max_steps``.
    """
    g = range(len(groups))
    share = {(r["src_group"], r["dst_group"]): r["c"] for r in mix_n.select("src_group", "dst_group", "c").collect()}
    factors = phi.groupBy(F.col("county").alias("dst")).agg(
        *[F.coalesce(F.max(F.when(F.col("age_group") == groups[i], F.col("phi"))), F.lit(0.0)).alias(f"p{i}") for i in g]
    )
    edges = kernel_n.where(F.col("dn") > 0).select(F.col("src_county").alias("src"), F.col("dst_county").alias("dst"), "dn")
    edges = reliable_checkpoint(edges.join(factors, "dst"))

    def step(x: DataFrame) -> DataFrame:
        sums = [F.sum(F.col("dn") * F.col(f"x{i}")).alias(f"s{i}") for i in g]
        spread_out = edges.join(x, "src").groupBy("dst").agg(*sums, *[F.first(f"p{i}").alias(f"p{i}") for i in g])
        mixed = [sum((F.col(f"s{i}") * float(share.get((groups[i], groups[j])) or 0.0) for i in g), F.lit(0.0)) for j in g]
        return spread_out.select(F.col("dst").alias("src"), *[(F.col(f"p{j}") * mixed[j]).alias(f"x{j}") for j in g])

    def total(x: DataFrame) -> float:
        return float(x.agg(F.sum(sum((F.col(f"x{i}") for i in g), F.lit(0.0)))).first()[0] or 0.0)

    x = factors.select(F.col("dst").alias("src"), *[F.lit(1.0).alias(f"x{i}") for i in g])
    size = total(x)
    growth: list[float] = []
    limits: list[float] = []
    for _ in range(0, max_steps, block):
        x = x.select("src", *[(F.col(f"x{i}") / size).alias(f"x{i}") for i in g])
        for _ in range(block):
            x = step(x)
        x = reliable_checkpoint(x)
        size = total(x)
        if size == 0:
            return 0.0
        growth.append(size ** (1 / block))
        if len(growth) >= 3:
            a, b, c = growth[-3:]
            bend = (c - b) - (b - a)
            limits.append(c - (c - b) ** 2 / bend if bend else c)
        if len(limits) >= 2 and abs(limits[-1] - limits[-2]) <= tol * limits[-1]:
            return limits[-1]
    raise RuntimeError(f"the spectral radius did not settle in {max_steps} steps; last estimates {limits[-2:]}")
