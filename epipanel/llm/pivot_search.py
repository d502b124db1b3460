"""Exact search for the largest inner products, over vectors keyed by their distance to pivots.

Numbers are first scaled and rounded down to integers, so scores are exact. One
more coordinate then gives every vector the same length; queries have 0 there.
The nearest vectors to a query are now those with the largest inner products.

Every vector is keyed by its nearest pivot and its distance to it. Vectors of one
pivot whose distances are close form a ring. By the triangle inequality, a ring
whose distances to its pivot lie between a and b is at least as far from a query
as the query's own distance to the pivot lies outside of a to b. That
bounds the scores within the ring. Rings are searched from the highest bound down, and
a query stops where no ring can reach its worst result so far.

Pivots, the rings' edges and a first guess at each query's worst result come from a
bounded sample of vectors. The sample changes how much is visited, never what is found.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epipanel.llm.texts import stretches
from epipanel.llm.vector_search import rows_of
from epipanel.session import run_dir, write_table

# Vectors, and queries, that one task compares.
VECTOR_BLOCK = 16_384
QUERY_BLOCK = 8_192

# Numbers in one temporary array.
_ROOM = 1 << 20

# Stands for the score of an empty place.
_NONE = np.iinfo(np.int64).min


@dataclass
class Pivots:
    """Pivots, the edges of the rings around each, and what makes vectors equally long."""

    at: np.ndarray  # one pivot a row, with the added coordinate
    edges: np.ndarray  # inner edges of each pivot's rings but the first, ascending
    longest: float  # largest squared length of a vector

    @property
    def rings(self) -> int:
        return self.edges.shape[1] + 1

    def distances(self, x: np.ndarray, added: np.ndarray) -> np.ndarray:
        """Distance of every vector to every pivot."""
        square = (x * x).sum(1) + added * added
        cross = x @ self.at[:, :-1].T + added[:, None] * self.at[:, -1]
        return np.sqrt(np.maximum(square[:, None] + (self.at * self.at).sum(1) - 2 * cross, 0))

    def ring(self, x: np.ndarray) -> np.ndarray:
        """The ring of every vector: its nearest pivot and its place among that pivot's rings."""
        far = self.distances(x, np.sqrt(np.maximum(self.longest - (x * x).sum(1), 0)))
        nearest = far.argmin(1)
        far = far[np.arange(len(x)), nearest]
        return nearest * self.rings + (self.edges[nearest] <= far[:, None]).sum(1)

    def bounds(self, queries: np.ndarray, ring: np.ndarray) -> np.ndarray:
        """A score that no vector of a ring exceeds, for every query and each of the given rings."""
        outside = np.zeros((len(self.at), 1))
        inner, outer = np.hstack([outside, self.edges]).ravel()[ring], np.hstack([self.edges, outside + np.inf]).ravel()[ring]
        far = self.distances(queries, np.zeros(len(queries)))[:, ring // self.rings]
        gap = np.maximum(np.maximum(inner - far, far - outer), 0)
        both = (queries * queries).sum(1)[:, None] + self.longest
        return (both - gap * gap) / 2 + 1e-6 * both + 1  # distances are rounded


def fit_pivots(sample: np.ndarray, longest: float, pivots: int = 64, rings: int = 16, steps: int = 5) -> Pivots:
    """Pivots at the centres of clusters of a sample, and rings that hold equal shares of it."""
    added = np.sqrt(np.maximum(longest - (sample * sample).sum(1), 0))
    full = np.hstack([sample, added[:, None]])
    found = Pivots(full[np.random.default_rng(3).permutation(len(full))[:pivots]], np.zeros((0, 0)), longest)
    for _ in range(steps):
        nearest = found.distances(sample, added).argmin(1)
        used = np.unique(nearest)
        found.at = np.stack([full[nearest == p].mean(0) for p in used])
    far = found.distances(sample, added)
    nearest = far.argmin(1)
    share = np.arange(1, rings) / rings
    found.edges = np.stack([np.quantile(far[nearest == p, p], share) if (nearest == p).any() else np.zeros(rings - 1) for p in range(len(found.at))])
    return found


class Best:
    """The best results of some queries so far, and the score that a new one must reach."""

    def __init__(self, own: np.ndarray, worst: np.ndarray, wanted: int):
        self.own, self.worst = own, worst.copy()
        self.ids = np.full((len(own), wanted), np.iinfo(np.int64).max)
        self.scores = np.full((len(own), wanted), _NONE)

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in candidates, with a row of scores for each of the queries ``rows``."""
        wanted = self.ids.shape[1]
        good = (scores >= self.worst[rows, None]) & (ids != self.own[rows, None])
        some = good.any(1)
        rows, scores, good = rows[some], scores[some], good[some]
        if not len(rows):
            return
        scores = np.where(good, scores, _NONE)
        if scores.shape[1] > wanted:  # all that tie with the last place stay in play
            last = scores.shape[1] - wanted
            scores[scores < np.partition(scores, last, axis=1)[:, last : last + 1]] = _NONE
        at, column = np.nonzero(scores > _NONE)
        query = np.concatenate([np.repeat(np.arange(len(rows)), wanted), at])
        every_id = np.concatenate([self.ids[rows].ravel(), ids[column]])
        every_score = np.concatenate([self.scores[rows].ravel(), scores[at, column]])
        order = np.lexsort((every_id, ~every_score, query))  # ~ turns the order around, without overflow
        first = np.searchsorted(query[order], np.arange(len(rows)))
        top = order[first[:, None] + np.arange(wanted)]
        self.ids[rows], self.scores[rows] = every_id[top], every_score[top]
        self.worst[rows] = np.maximum(self.worst[rows], self.scores[rows, -1])


def search(ids: np.ndarray, x: np.ndarray, ring: np.ndarray, queries: np.ndarray, best: Best, pivots: Pivots) -> None:
    """Search vectors of some rings. A query enters a ring only if its bound reaches the query's worst result so far."""
    order = np.argsort(ring, kind="stable")
    held, start = np.unique(ring[order], return_index=True)
    inside = np.split(order, start[1:])
    bound = pivots.bounds(queries, held)
    for r in np.argsort(-bound.max(0), kind="stable"):
        entering = np.flatnonzero(bound[:, r] >= best.worst)
        for rows in steps(entering, len(inside[r])):
            best.offer(rows, ids[inside[r]], (queries[rows] @ x[inside[r]].T).astype(np.int64))


def steps(rows: np.ndarray, width: int) -> list[np.ndarray]:
    """Rows in portions that keep an array of ``width`` columns within bounds."""
    portion = max(1, _ROOM // max(width, 1))
    return [rows[i : i + portion] for i in range(0, len(rows), portion)]


def deal(counts: dict[int, int], rings: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of every ring; small neighbouring rings share one block."""
    first, parts = np.zeros(rings, np.int64), np.ones(rings, np.int64)
    block = held = 0
    for ring in range(rings):
        count = counts.get(ring, 0)
        if held and held + count > VECTOR_BLOCK:
            block, held = block + 1, 0
        first[ring], parts[ring] = block, max(1, -(-count // VECTOR_BLOCK))
        block, held = block + parts[ring] - 1, held + count
    return first, parts


def largest_products(
    vectors: DataFrame, queries: Column, neighbours: int = 5, scale: float = 256, sample: int = 20_000, pivots: int = 64, rings: int = 16
) -> DataFrame:
    """The largest integer inner products of each row that meets ``queries`` with all other rows.

    Reads ``vec_id`` (an integer) and ``embedding``, and ignores other columns. Every
    number x of a vector counts as ``floor(scale * x)``. Returns ``query_id``, ``rank`` (from 1,
    largest first, ties to the smaller id), ``vec_id`` and ``score``. Results are exact.

    Rows take no part if their id or vector is null or a number in it is null or not
    finite. Zero and empty vectors do take part. A vector shorter than another counts as
    filled up with zeros. Of rows with the same id, the smallest vector counts. Scaled
    numbers and scores must fit into 64 bits. An empty table has no results.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score long"
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    scaled = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale)).alias("vector")
    usable = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
    once = usable.select(F.col("vec_id").cast("long"), scaled, queries.alias("asked")).groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked"))
    stored = write_table(once, run_dir(spark, "scaled_vectors"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v)
    size = stored.agg(F.count("*").alias("rows"), F.count_if("asked").alias("asked"), F.max(F.size("vector")).alias("width"), F.max(square).alias("longest")).first()
    if not size.asked:
        return spark.createDataFrame([], schema)
    width = size.width
    kind = np.float64 if size.longest < 2**53 else np.int64  # doubles hold all scores exactly up to there

    drawn = stored.orderBy(F.xxhash64("vec_id"), "vec_id").select("vec_id", "vector").limit(sample).toArrow()
    seen_ids, seen = drawn.column("vec_id").to_numpy(), rows_of(drawn.column("vector"), width, kind)
    fitted = fit_pivots(seen.astype(np.float64), size.longest, pivots, rings)

    def key(batches):
        for batch in batches:
            x = rows_of(batch.column("vector"), width, kind)
            yield batch.append_column("ring", pa.array(fitted.ring(x.astype(np.float64)), pa.int64()))

    keyed = write_table(stored.select("vec_id", "vector", "asked").mapInArrow(key, "vec_id long, vector array<long>, asked boolean, ring long"), run_dir(spark, "rings"))
    counts = {row.ring: row["count"] for row in keyed.groupBy("ring").count().collect()}
    first, parts = deal(counts, len(fitted.at) * fitted.rings)
    blocks, groups = int((first + parts).max()), -(-size.asked // QUERY_BLOCK)

    def send(batches):
        """Every query, with its worst result among the sample, for each block that may hold a better one."""
        for batch in batches:
            own, x = batch.column("vec_id").to_numpy(), rows_of(batch.column("vector"), width, kind)
            for some in steps(np.arange(len(own)), max(len(seen), len(first), blocks)):
                best = Best(own[some], np.full(len(some), _NONE), neighbours)
                best.offer(np.arange(len(some)), seen_ids, (x[some] @ seen.T).astype(np.int64))
                row, ring = np.nonzero(fitted.bounds(x[some].astype(np.float64), np.arange(len(first))) >= best.worst[:, None])
                target = stretches(first[ring], parts[ring])
                row, target = np.divmod(np.unique(np.repeat(row, parts[ring]) * blocks + target), blocks)
                for piece in steps(np.arange(len(row)), width):
                    at = some[row[piece]]
                    columns = [batch.column("vec_id").take(pa.array(at)), batch.column("vector").take(pa.array(at)), best.worst[row[piece]], target[piece]]
                    yield pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], ["vec_id", "vector", "worst", "block"])

    def compare(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        own = wanted.column("vec_id").to_numpy()
        best = Best(own, wanted.column("worst").to_numpy(), neighbours)
        if rows.num_rows and wanted.num_rows:
            x, asked = (rows_of(t.column("vector"), width, kind) for t in (rows, wanted))
            search(rows.column("vec_id").to_numpy(), x, rows.column("ring").to_numpy(), asked, best, fitted)
        found = best.scores > _NONE
        query = np.broadcast_to(own[:, None], found.shape)
        return pa.table([query[found], best.ids[found], best.scores[found]], ["query_id", "vec_id", "score"])

    places = spark.createDataFrame([(r, int(f), int(n)) for r, (f, n) in enumerate(zip(first, parts, strict=True))], "ring long, first long, parts long")
    number = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    copies = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")
    dealt = keyed.join(F.broadcast(places), "ring").select("vec_id", "vector", "ring", number.alias("block"), copies)
    sent = keyed.where("asked").select("vec_id", "vector").mapInArrow(send, "vec_id long, vector array<long>, worst long, block long")
    sent = sent.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
    found = dealt.groupBy("block", "group").cogroup(sent.groupBy("block", "group")).applyInArrow(compare, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
