"""Nearest neighbours by cosine over learned binary codes.

Unit vectors are rotated so that the signs of their coordinates keep as much of
them as possible; the signs are the code. A code is split into bytes, and each
byte has its own index. Codes within a Hamming radius differ by at most a fair
share of it in some byte, so probing every byte's index for values that near
finds them all. What is found is ranked by the cosine of the original vectors.
Each query has its own radius: the one within which vectors as near as the ones
found so far have their codes.

Vectors and queries are dealt out in blocks, and every block of queries searches
the index of every block of vectors, so no task holds more than two blocks. Blocks are
large, because a vector travels once for every block of queries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epipanel.llm.texts import stretches

VECTOR_BLOCK = 16_384
QUERY_BLOCK = 8_192
ANGLES = 64

_DIFFERENCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)).astype(np.int64)


@dataclass
class Codes:
    """The rotation that makes codes, and how far codes differ at each angle."""

    rotation: np.ndarray
    reach: np.ndarray  # radius to search for vectors at an angle, by equal steps from 0 to 180 degrees

    def encode(self, unit: np.ndarray) -> np.ndarray:
        """Codes of unit vectors, a row of bytes each."""
        return np.packbits(unit @ self.rotation > 0, axis=1)

    def radius(self, cosine: float) -> int:
        """The radius that finds vectors of this cosine or a higher one."""
        return int(self.reach[_steps(cosine)])


def _steps(cosine: np.ndarray | float) -> np.ndarray:
    """Angles in whole steps."""
    return (np.arccos(np.clip(cosine, -1, 1)) * (ANGLES / np.pi)).astype(np.int64)


def unit_vectors(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def fit_codes(x: np.ndarray, recall: float = 0.97, bits: int = 64, steps: int = 30, probes: int = 300, pairs: int = 1000) -> Codes:
    """Learn a rotation from sample vectors, and the least radius that finds this share of the vectors at each angle.

    The radii are measured between ``probes`` vectors, drawn evenly from the
    sample, and the whole sample. An angle with fewer than ``pairs`` pairs takes in
    the next wider ones; where those are too few as well, all codes are searched.
    """
    unit = unit_vectors(x)
    values, axes = np.linalg.eigh(unit.T @ unit)
    axes = axes[:, np.argsort(-values)[:bits]]
    main = unit @ axes
    turn = np.linalg.qr(np.random.default_rng(5).normal(size=(main.shape[1],) * 2))[0]
    for _ in range(steps):  # turn towards the nearest signs, then fit the signs again
        u, _, v = np.linalg.svd(np.sign(main @ turn).T @ main)
        turn = (u @ v).T
    codes = Codes(axes @ turn, np.full(ANGLES + 1, bits))
    code = codes.encode(unit)
    seen = np.zeros((ANGLES + 1, bits + 1), np.int64)  # pairs by angle and by differing bits
    for i in np.random.default_rng(6).permutation(len(unit))[:probes]:
        others = np.arange(len(unit)) != i
        np.add.at(seen, (_steps(unit[others] @ unit[i]), np.bitwise_count(code[others] ^ code[i]).sum(1)), 1)
    for angle in range(ANGLES + 1):
        wider = seen[angle:].cumsum(0)
        enough = np.flatnonzero(wider.sum(1) >= pairs)
        if len(enough):
            found = wider[enough[0]].cumsum()
            codes.reach[angle] = np.argmax(found >= recall * found[-1])
    codes.reach = np.maximum.accumulate(codes.reach)
    return codes


class Index:
    """The vectors of one block, sorted by each byte of their codes."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, codes: Codes):
        self.ids, self.x, self.codes = ids, x, codes
        self.length = np.sqrt((x * x).sum(1))
        code = codes.encode(x / self.length[:, None])
        self.code = np.ascontiguousarray(code.T)
        order = np.argsort(code, axis=0, kind="stable")
        self.order = order.T.ravel()  # one byte's index after the other
        self.bounds = np.stack([np.searchsorted(c[o], np.arange(257)) + i * len(ids) for i, (c, o) in enumerate(zip(self.code, order.T, strict=True))])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Places of all vectors whose codes differ in at most ``radius`` bits."""
        found = np.zeros(len(self.ids), bool)
        index, value = np.nonzero(_DIFFERENCE[code] <= radius // len(code))
        begin = self.bounds[index, value]
        found[self.order[stretches(begin, self.bounds[index, value + 1] - begin)]] = True
        at = np.flatnonzero(found)
        return at[np.bitwise_count(self.code[:, at] ^ code[:, None]).sum(0) <= radius]

    def nearest(self, own: int, x: np.ndarray, neighbours: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the nearest vectors but the query's own; the radius grows until it covers the angle of the last one."""
        length = np.sqrt((x * x).sum())
        code = self.codes.encode((x / length)[None])[0]
        wanted = min(neighbours, int((self.ids != own).sum()))
        radius = self.codes.radius(1)  # no angle needs less
        while True:
            at = self.within(code, radius)
            at = at[self.ids[at] != own]
            if len(at) < wanted:
                radius += len(code)
                continue
            cosine = (self.x[at] * x).sum(1) / (self.length[at] * length)
            best = np.lexsort((self.ids[at], -cosine))[:wanted]
            needed = self.codes.radius(cosine[best[-1]]) if wanted else 0
            if needed <= radius:
                return self.ids[at[best]], cosine[best]
            radius = needed


def rows_of(column: pa.ChunkedArray | pa.Array, width: int, kind: type = np.float64) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.asarray(pc.list_value_length(column), np.int64)
    x = np.zeros((len(column), width), kind)
    x[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return x


def _matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors; of rows that share an id, the smallest vector stays."""
    ids, x = table.column("vec_id").to_numpy(), rows_of(table.column("embedding"), width)
    order = np.lexsort((*x.T[::-1], ids))
    order = order[np.append(True, ids[order][1:] != ids[order][:-1])] if len(ids) else order
    return ids[order], x[order]


def nearest_vectors(vectors: DataFrame, queries: Column, neighbours: int = 5, sample: int = 20_000) -> DataFrame:
    """The nearest neighbours of each row that meets the condition ``queries``, among all other rows.

    Reads ``vec_id`` (an integer) and ``embedding`` and ignores other columns.
    Returns ``query_id``, ``rank`` (from 1, nearest first, ties to the smaller id),
    ``vec_id`` and ``score`` (cosine of the original vectors). Rows whose id or
    vector is null, or whose vector is all zero or holds a null or non-finite number take
    no part. Next to a longer vector, a shorter one counts as filled up with zeros. Rows
    with the same id count as one. Codes are learnt from at most ``sample`` vectors; all are indexed. About
    97% or more of the true neighbours are found: how far to search for vectors at
    an angle is measured from 300 vectors drawn evenly from that sample.
    """
    result = "query_id long, rank int, vec_id long, score double"
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long"), "embedding").where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda v: v != 0))
    usable = usable.withColumn("asked", F.coalesce(queries, F.lit(False)))
    size = usable.agg(F.count("*").alias("rows"), F.count_if("asked").alias("asked"), F.max(F.size("embedding")).alias("width")).first()
    if not size.rows:
        return vectors.sparkSession.createDataFrame([], result)
    asked, width = usable.where("asked"), size.width
    row_blocks, query_blocks = -(-size.rows // VECTOR_BLOCK), max(1, -(-size.asked // QUERY_BLOCK))
    drawn = usable.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample)
    codes = fit_codes(_matrix(drawn.toArrow(), width)[1])

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if rows.num_rows and wanted.num_rows:
            index = Index(*_matrix(rows, width), codes)
            for own, x in zip(*_matrix(wanted, width), strict=True):
                ids, cosine = index.nearest(own, x, neighbours)
                found.append((np.full(len(ids), own), ids, cosine))
        columns = map(np.concatenate, zip(*found, strict=True)) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"])

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        number = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own)
        return rows.select("vec_id", "embedding", number, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    keys = ["rows_part", "asked_part"]
    left = dealt(usable, "rows_part", row_blocks, "asked_part", query_blocks).groupBy(*keys)
    right = dealt(asked, "asked_part", query_blocks, "rows_part", row_blocks).groupBy(*keys)
    found = left.cogroup(right).applyInArrow(lambda _, a, b: search(a, b), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
