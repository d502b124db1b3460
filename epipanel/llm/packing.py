"""Packing documents into training sequences of a fixed number of tokens.

Every document becomes a piece of at most one sequence's length; only longer
documents are cut. Pieces above a third of a sequence fit at most two to a
sequence, so they are matched first, each with the largest partner that still
fits. Smaller pieces then fill the tightest remaining gap, largest pieces first.

Which piece of a given length goes where makes no difference, so the plan is made
from the number of pieces of each length: a table no longer than a sequence, at
any size of the corpus. Executors then give every piece its place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.llm.bpe import codec
from epipanel.llm.texts import chunks, strings
from epipanel.session import run_dir, write_table


def piece_lengths(total: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: all full but the first, which holds the rest."""
    full, rest = divmod(total, capacity)
    return [rest] * (rest > 0) + [capacity] * full


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, keep_ids: bool = True) -> DataFrame:
    """Tokenize whole texts and cut documents longer than ``capacity`` tokens.

    Every document's ids end with ``end_id``, so an empty or null text is one
    piece of one token. Returns a row per piece: ``doc_id``, ``piece`` (from 0),
    ``start`` (its document's ids before it), ``length``, ``ids_crc32`` (of its
    ids as little-endian 32-bit numbers), on request its ``ids``, and for
    ``place_pieces`` the writing task (``part``) and the piece's number among
    those of its length there (``nth``).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part = codec(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for chunk in chunks(batches):
            ids, offsets = own.encode(strings(chunk.column("text")))
            rows: list[tuple] = []
            pieces = []
            for row in range(chunk.num_rows):
                document = np.append(ids[offsets[row] : offsets[row + 1]], end_id).astype("<u4")
                start = 0
                for piece, length in enumerate(piece_lengths(len(document), capacity)):
                    own_ids = document[start : start + length]
                    rows.append((row, piece, start, length, zlib.crc32(own_ids), seen[length]))
                    if keep_ids:
                        pieces.append(own_ids)
                    seen[length] += 1
                    start += length
            row, piece, start, length, crc, nth = map(np.array, zip(*rows, strict=True))
            out = {"doc_id": chunk.column("doc_id").take(pa.array(row)), "piece": piece.astype(np.int32), "start": start, "length": length, "ids_crc32": crc.astype(np.int64)}
            if keep_ids:
                bounds = np.append(0, np.cumsum(length)).astype(np.int32)
                out["ids"] = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(pieces).astype(np.int32)))
            yield pa.RecordBatch.from_pydict(out | {"part": np.full(len(row), part, np.int32), "nth": nth})

    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, piece int, start long, length long, ids_crc32 long," + " ids array<int>," * keep_ids + " part int, nth long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


@dataclass
class Plan:
    """Where the pieces of each length go.

    ``moves`` holds (length, first, count, sequence, offset): the pieces of that
    length numbered ``first`` to ``first + count - 1`` go to as many sequences in
    a row, at ``offset``.
    """

    capacity: int
    moves: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    sequences: int = 0
    _used: dict[int, int] = field(default_factory=dict)
    _gaps: dict[int, list[tuple[int, int]]] = field(default_factory=dict)

    def _put(self, length: int, sequence: int, count: int, offset: int) -> None:
        first = self._used.get(length, 0)
        self.moves.append((length, first, count, sequence, offset))
        self._used[length] = first + count

    def _open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def match(self, left: np.ndarray) -> None:
        """Place the pieces above a third of the capacity, two to a sequence where they fit."""
        least = self.capacity // 3 + 1
        for long in range(self.capacity, least - 1, -1):
            partner = min(long, self.capacity - long)
            while left[long]:
                while partner >= least and left[partner] < 1 + (partner == long):
                    partner -= 1
                if partner < least:
                    count, filled = int(left[long]), long
                else:
                    count, filled = int(min(left[partner], left[long]) if partner != long else left[long] // 2), long + partner
                first = self._open(count)
                self._put(long, first, count, 0)
                left[long] -= count
                if filled > long:
                    self._put(partner, first, count, long)
                    left[partner] -= count
                if filled < self.capacity:
                    self._gaps.setdefault(self.capacity - filled, []).append((first, count))

    def fill(self, left: np.ndarray) -> None:
        """Place the other pieces, largest first, each in the tightest gap that takes it."""
        for length in range(self.capacity // 3, 0, -1):
            gap = length
            while left[length]:
                while gap < self.capacity and not self._gaps.get(gap):
                    gap += 1
                each = gap // length
                wanted = max(1, int(left[length]) // each)
                if gap == self.capacity:
                    first, count = self._open(wanted), wanted
                else:
                    first, count = self._gaps[gap].pop()
                    if count > wanted:
                        self._gaps[gap].append((first + wanted, count - wanted))
                        count = wanted
                each = min(each, int(left[length]))
                for k in range(each):
                    self._put(length, first, count, self.capacity - gap + k * length)
                left[length] -= each * count
                if gap > each * length:
                    self._gaps.setdefault(gap - each * length, []).append((first, count))


def plan_packing(counts: dict[int, int], capacity: int) -> Plan:
    """Plan sequences for ``counts`` pieces of each length."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = Plan(capacity)
    plan.match(left)
    plan.fill(left)
    return plan


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in that sequence.

    ``pieces`` is a stored table of ``token_pieces``. Sequences are filled from 0
    without gaps and hold at most ``capacity`` tokens. No pieces give no rows.
    """
    spark = pieces.sparkSession
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_part = by_part.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    totals = pieces.groupBy("length").agg(F.count("*").alias("n")).collect()  # a row per length at most
    plan = plan_packing({r["length"]: r["n"] for r in totals}, capacity)
    moves = spark.createDataFrame(plan.moves or [], "length long, first long, count long, sequence long, offset long")
    number = F.col("before") + F.col("nth")
    return (
        pieces.join(by_part.drop("n"), ["part", "length"])
        # The plan's size depends on the capacity alone, not on the corpus.
        .join(F.broadcast(moves), "length")
        .where((number >= F.col("first")) & (number < F.col("first") + F.col("count")))
        .withColumn("sequence_id", F.col("sequence") + number - F.col("first"))
        .select(*[c for c in pieces.columns if c not in ("part", "nth")], "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = True) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Texts are tokenized once and the pieces stored in the shared folder, so that
    their numbering is fixed whatever executor reads them later. Columns other
    than ``doc_id`` and ``text`` are ignored; repeated rows are packed each.
    """
    pieces = token_pieces(docs, tokenizer, capacity, end_id, keep_ids)
    return place_pieces(write_table(pieces, run_dir(docs.sparkSession, "pieces")), capacity)
