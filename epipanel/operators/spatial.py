"""County geometry and distance-based spatial weights.

Centroids are computed per row with Spark's higher-order array functions, so a
county's rings never leave the JVM. Weights are edge tables keyed by
(src_county, dst_county), restricted to the selected counties by semi-joins.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.functions.labels import unit_label
from epipanel.functions.mathx import EARTH_RADIUS_M, haversine_m
from epipanel.study import GROUPS


def _ring_stats(ring: Column) -> Column:
    """Signed shoelace area and centroid sums of one closed ring."""
    n = F.size(ring)
    a = F.slice(ring, 1, n - 1)
    b = F.slice(ring, 2, n - 1)
    terms = F.zip_with(
        a,
        b,
        lambda p, q: F.struct(
            (p["lon"] * q["lat"] - q["lon"] * p["lat"]).alias("cross"),
            ((p["lon"] + q["lon"]) * (p["lon"] * q["lat"] - q["lon"] * p["lat"])).alias("cx"),
            ((p["lat"] + q["lat"]) * (p["lon"] * q["lat"] - q["lon"] * p["lat"])).alias("cy"),
        ),
    )
    zero = F.struct(F.lit(0.0).alias("cross"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy"))
    return F.aggregate(
        terms,
        zero,
        lambda acc, t: F.struct(
            (acc["cross"] + t["cross"]).alias("cross"),
            (acc["cx"] + t["cx"]).alias("cx"),
            (acc["cy"] + t["cy"]).alias("cy"),
        ),
    )


def county_centroids(shapes: DataFrame) -> DataFrame:
    """Planar area-weighted centroid and area (square degrees) of each shape row.

    Every ring counts as outer: ring centroids are weighted by |area|.
    """
    per_ring = F.transform(
        "rings",
        lambda r: F.struct(
            (_ring_stats(r)["cross"] / 2.0).alias("area"),
            _ring_stats(r)["cx"].alias("cx"),
            _ring_stats(r)["cy"].alias("cy"),
        ),
    )
    zero = F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("x"), F.lit(0.0).alias("y"))
    # A ring's centroid is (cx, cy) / (6 A); weighted by |A| that is (cx, cy) * sign(A) / 6.
    tot = F.aggregate(
        per_ring,
        zero,
        lambda acc, s: F.struct(
            (acc["w"] + F.abs(s["area"])).alias("w"),
            (acc["x"] + F.when(s["area"] != 0, F.signum(s["area"]) * s["cx"] / 6.0).otherwise(0.0)).alias("x"),
            (acc["y"] + F.when(s["area"] != 0, F.signum(s["area"]) * s["cy"] / 6.0).otherwise(0.0)).alias("y"),
        ),
    )
    t = shapes.select("county_name", tot.alias("_t"))
    area = F.col("_t.w")
    return t.select(
        "county_name",
        F.when(area > 0, F.col("_t.x") / area).alias("lon"),
        F.when(area > 0, F.col("_t.y") / area).alias("lat"),
        area.alias("area"),
    )


def haversine_pairs(centroids: DataFrame, max_m: float | None = None, radius: float = EARTH_RADIUS_M) -> DataFrame:
    """Great-circle distance for every ordered pair of centroids (self pairs included).

    Without a cut-off the output is every pair by definition. With ``max_m`` the
    pairs are blocked on latitude bands one cut-off wide: two points within
    ``max_m`` lie in the same or adjacent bands, so the equi-join on band misses
    no pair and never forms the full product.
    """
    c = centroids.where(F.col("lat").isNotNull()).select("county_name", "lon", "lat")
    src = c.select(F.col("county_name").alias("src_county"), F.col("lon").alias("lon1"), F.col("lat").alias("lat1"))
    dst = c.select(F.col("county_name").alias("dst_county"), F.col("lon").alias("lon2"), F.col("lat").alias("lat2"))
    if max_m is None:
        pairs = src.join(dst, how="cross")
    else:
        band_deg = max(max_m / (radius * math.pi / 180.0), 1e-9)
        src = src.withColumn("_band", F.explode(F.array(*[F.floor(F.col("lat1") / band_deg) + k for k in (-1, 0, 1)])))
        dst = dst.withColumn("_band", F.floor(F.col("lat2") / band_deg))
        pairs = src.join(dst, "_band").drop("_band")
    out = pairs.select(
        "src_county", "dst_county", haversine_m(F.col("lon1"), F.col("lat1"), F.col("lon2"), F.col("lat2"), radius).alias("metres")
    )
    return out if max_m is None else out.where(F.col("metres") <= max_m)


def within(df: DataFrame, counties: Sequence[str], cols: Sequence[str] = ("src_county", "dst_county")) -> DataFrame:
    """Edges whose ends are all among ``counties`` (the induced subgraph)."""
    cond = None
    for c in cols:
        part = F.col(c).isin(list(counties))
        cond = part if cond is None else cond & part
    return df.where(cond)


def inverse_distance_weights(pairs: DataFrame) -> DataFrame:
    """1 / metres, 0 where the distance is 0."""
    return pairs.select(
        "src_county", "dst_county", F.when(F.col("metres") == 0, 0.0).otherwise(1.0 / F.col("metres")).alias("weight")
    )


def power_law(order: Column, rho: Column | float, maxlag: int) -> Column:
    """order^-rho for order <= maxlag, else 0 (order = hops + 1; the county itself has order 1)."""
    r = rho if isinstance(rho, Column) else F.lit(float(rho))
    return F.when(order <= maxlag, F.pow(order.cast("double"), -r)).otherwise(0.0)


def power_law_weights(hops: DataFrame, counties: Sequence[str], rho: float = 2.0, maxlag: int = 5) -> DataFrame:
    """Unnormalised power-law decay with adjacency order between the selected counties."""
    e = within(hops, counties)
    order = F.col("hops") + 1
    return e.select("src_county", "dst_county", "hops", power_law(order, rho, maxlag).alias("weight"))


def per_hop_weights(
    hops: DataFrame, counties: Sequence[str], maxlag: int = 2, omega: dict[int, float] | None = None
) -> DataFrame:
    """Weight 1 at order 1, exp(omega_k) at order k in 2..maxlag, 0 beyond maxlag."""
    omega = omega or {}
    e = within(hops, counties)
    order = F.col("hops") + 1
    free = F.create_map(*[x for k in range(2, maxlag + 1) for x in (F.lit(k), F.lit(math.exp(omega.get(k, 0.0))))]) if maxlag >= 2 else None
    w = F.when(order == 1, 1.0)
    if free is not None:
        w = w.when(order <= maxlag, F.element_at(free, order))
    return e.select("src_county", "dst_county", "hops", w.otherwise(0.0).alias("weight"))


def unit_pairs(edges: DataFrame, groups: Sequence[str] = GROUPS) -> DataFrame:
    """Every county edge repeated for every ordered pair of groups."""
    garr = F.array(*[F.lit(g) for g in groups])
    return edges.withColumn("src_group", F.explode(garr)).withColumn("dst_group", F.explode(garr))


def expand_unit_neighbours(hops: DataFrame, counties: Sequence[str], groups: Sequence[str] = GROUPS) -> DataFrame:
    """Adjacency order between every ordered pair of county-group units."""
    e = unit_pairs(within(hops, counties).select("src_county", "dst_county", "hops"), groups)
    return e.select(
        unit_label("src_county", "src_group").alias("src_label"),
        unit_label("dst_county", "dst_group").alias("dst_label"),
        "src_county",
        "src_group",
        "dst_county",
        "dst_group",
        "hops",
    )


# Classes of source groups that share one decay exponent.
DEFAULT_GROUP_CLASSES: dict[str, str] = {
    "under 5": "under 5",
    "5-19": "5-19 & 60 above",
    "60 above": "5-19 & 60 above",
    "20-59": "20-59",
}


def grouped_power_law(
    hops: DataFrame,
    counties: Sequence[str],
    groups: Sequence[str] = GROUPS,
    classes: dict[str, str] | None = None,
    rho: dict[str, float] | None = None,
    maxlag: int = 5,
) -> DataFrame:
    """Power-law weights between units with one exponent per class of the source group."""
    classes = classes or DEFAULT_GROUP_CLASSES
    rho = rho or {c: 2.0 for c in set(classes.values())}
    cls = F.create_map(*[F.lit(x) for kv in classes.items() for x in kv])
    rho_map = F.create_map(*[x for c, r in rho.items() for x in (F.lit(c), F.lit(float(r)))])
    e = unit_pairs(within(hops, counties).select("src_county", "dst_county", "hops"), groups)
    e = e.withColumn("class", F.element_at(cls, F.col("src_group")))
    order = F.col("hops") + 1
    return e.select(
        "src_county",
        "src_group",
        "dst_county",
        "dst_group",
        "class",
        power_law(order, F.element_at(rho_map, F.col("class")), maxlag).alias("weight"),
    )
