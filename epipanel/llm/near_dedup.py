"""Near-duplicate documents by an inverted join over MinHash signatures.

A document's signature has one value per coordinate, and two documents agree in a
coordinate with a probability equal to the similarity of their shingle sets. Each
document is posted under its rarest coordinate-value pairs only: two documents
that agree in ``matches`` coordinates must meet under one of them. Where documents
meet, their collisions are counted on the signatures alone. Only those with enough
send their full shingle sets, on which links are confirmed.

Large groups stay cheap. Documents with equal shingle sets are represented by one
of them, posting lists with the same members are merged, a pair that meets in
several lists counts in one, long lists are dealt out in blocks, and a pair that
is already connected by other links is not compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.llm.components import connected_components
from epipanel.llm.shingles import set_digests, shingle_sets, signatures
from epipanel.llm.texts import chunks, offsets_of, stretches
from epipanel.session import checked_broadcast, run_dir, write_table

COORDINATES = 32
# Documents of a posting list that one task compares with as many others, and about how many shingles (of 8 bytes) they may have.
BLOCK = 1024
BLOCK_SHINGLES = 1_000_000
# Candidates (a row of about 200 bytes each) that may be broadcast to the texts; more are joined by a shuffle.
WANTED_ROWS = 200_000


def least_matches(similarity: float, coordinates: int = COORDINATES) -> int:
    """Agreeing coordinates that a pair of this similarity reaches but for about one time in 30,000."""
    return max(1, int(coordinates * similarity - 4.2 * (coordinates * similarity * (1 - similarity)) ** 0.5))


def _rows(values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A matrix as a column of lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel(), kind))


def signed_documents(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, two digests of the shingle set and its signature (null without shingles)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            sets, offsets = shingle_sets(part.column("text"), words)
            size = np.diff(offsets)
            first, second = set_digests(sets, offsets)
            listed = _rows(signatures(sets, offsets, COORDINATES).view(np.int32), pa.int32())
            at = pa.array(np.cumsum(size > 0) - 1, mask=size == 0)
            columns = [part.column("doc_id"), size, first, second, listed.take(at)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "n_shingles", "first", "second", "signature"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {_key(docs)}, n_shingles long, first long, second long, signature array<int>"
    )


def _key(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def postings(classes: DataFrame, matches: int) -> DataFrame:
    """Posting lists of the shingle sets that may have a partner, cut into blocks.

    ``classes`` has a set's digest ``first``, its size ``n_shingles`` and its
    ``signature``. Returns ``item`` (a coordinate and value), the pair of blocks
    ``left`` and ``right`` to compare, ``own`` (the set's block), ``first``,
    ``posted`` (a bit for each coordinate it is posted under) and ``weight`` (how
    common its values are; the centre of a group of copies has the highest).
    """
    items = classes.select("first", "n_shingles", F.posexplode("signature").alias("at", "value")).select(
        "first", "n_shingles", (F.shiftleft(F.col("at").cast("long"), 32) + F.col("value").cast("long")).alias("item"), F.expr("shiftleft(1L, at)").alias("bit")
    )
    common = items.groupBy("item").agg(F.count("*").alias("n")).where("n > 1")
    # Of all coordinates, the rarest ones up to `prefix` are enough to meet; those met nowhere else come first.
    unposted = matches - 1
    prefix = F.slice("items", 1, F.size("items") - unposted)
    listed = (
        items.join(common, "item")
        .groupBy("first", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("n", "item", "bit"))).alias("items"), F.sum("n").alias("weight"))
        .where(F.size("items") > unposted)
        .select("first", "n_shingles", "weight", F.aggregate(prefix, F.lit(0).cast("long"), lambda bits, x: bits.bitwiseOR(x.bit)).alias("posted"), F.explode(prefix.item).alias("item"))
    )
    listed = write_table(listed, run_dir(classes.sparkSession, "postings"))
    members = F.sum(F.xxhash64("first").cast("decimal(38,0)")).alias("members")
    lists = listed.groupBy("item").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"), members).where("n > 1")
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    lists = lists.groupBy("n", "shingles", "members").agg(F.min("item").alias("item")).select("item", blocks)
    own = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    return listed.join(lists, "item").withColumn("own", own).select(
        "item",
        "own",
        "first",
        "posted",
        "weight",
        F.explode(
            F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(F.least(b, "own").alias("left"), F.greatest(b, "own").alias("right")))
        ).alias("pair"),
    ).select("item", "pair.*", "own", "first", "posted", "weight")


class Collisions:
    """Counts in how many coordinates the signatures of one block agree.

    Each coordinate has its own posting lists. A signature with ``matches``
    collisions is in one of the shortest lists, all but ``matches - 1``. These are
    merged; the long ones are skipped to the signatures found in the short ones.
    """

    def __init__(self, signature: np.ndarray, matches: int):
        n, coordinates = signature.shape
        place = np.arange(n)[:, None]
        order = np.argsort(signature, axis=0, kind="stable")
        ranked = np.take_along_axis(signature, order, 0)
        change = np.ones((n + 1, coordinates), bool)
        change[1:n] = ranked[1:] != ranked[:-1]
        begin = np.maximum.accumulate(np.where(change[:-1], place, 0), axis=0)
        end = np.minimum.accumulate(np.where(change[1:], place + 1, n)[::-1], axis=0)[::-1]
        self.begin, self.length = np.empty_like(order), np.empty_like(order)
        np.put_along_axis(self.begin, order, begin + n * np.arange(coordinates), 0)
        np.put_along_axis(self.length, order, end - begin, 0)
        self.lists = order.T.ravel()
        self.signature, self.matches = signature, matches
        self.possible = (self.length > 1).sum(1) >= matches

    def partners(self, i: int) -> np.ndarray:
        """Places of the signatures that agree with that at ``i`` in enough coordinates, itself included."""
        by_length = np.argsort(self.length[i])
        short, long = np.split(by_length, [len(by_length) - self.matches + 1])
        count = np.bincount(self.lists[stretches(self.begin[i, short], self.length[i, short])], minlength=len(self.signature))
        met = np.flatnonzero(count)
        return met[count[met] + (self.signature[met[:, None], long] == self.signature[i, long]).sum(1) >= self.matches]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _close(size: np.ndarray, i: int, percent: int) -> np.ndarray:
    """Whether sets of these sizes can be linked with the one at ``i``."""
    return 100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i])


def _colliding(table: pa.Table, matches: int, percent: int) -> np.ndarray:
    """Which members of one pair of blocks have a partner with enough collisions.

    A pair that meets in several posting lists counts only in that of the lowest
    coordinate, and a pair of one block only where that block meets itself.
    """
    found = Collisions(_matrix(table.column("signature")), matches)
    size, own = table.column("n_shingles").to_numpy(), table.column("own").to_numpy()
    posted = (table.column("posted").to_numpy()[:, None] >> np.arange(COORDINATES) & 1).astype(bool)
    item, left, right = (table.column(name)[0].as_py() for name in ("item", "left", "right"))
    coordinate = (item + (1 << 31)) >> 32
    out = np.zeros(len(size), bool)
    for i in np.flatnonzero(found.possible):
        if out[i]:
            continue
        near = found.partners(i)
        near = near[(near != i) & _close(size, i, percent)[near] & ((own[near] != own[i]) | (left == right))]
        if len(near):
            both = (found.signature[near] == found.signature[i]) & posted[near] & posted[i]
            near = near[both.argmax(1) == coordinate]
            out[near] = True
            out[i] = len(near) > 0
    return out


def _links(table: pa.Table, matches: int, percent: int) -> list[tuple[int, int]]:
    """Links that connect the documents of one posting list as all its links would."""
    node = table.column("node").to_numpy()
    found = Collisions(_matrix(table.column("signature")), matches)
    sets = table.column("shingles").combine_chunks()
    size = np.asarray(sets.value_lengths(), np.int64)
    begin = offsets_of(size)
    _, shingle = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    marked = np.zeros(len(shingle) + 1, bool)
    group = np.arange(len(node))
    links = []
    for i in np.argsort(-table.column("weight").to_numpy(), kind="stable"):
        near = (group != group[i]) & _close(size, i, percent)
        if not near.any():
            continue
        partners = found.partners(i)
        near = partners[near[partners]]
        if not len(near):
            continue
        own = shingle[begin[i] : begin[i + 1]]
        marked[own] = True
        shared = np.add.reduceat(marked[shingle[stretches(begin[near], size[near])]], offsets_of(size[near])[:-1], dtype=np.int64)
        marked[own] = False
        near = near[100 * shared >= percent * (size[i] + size[near] - shared)]
        joined, first = np.unique(group[near], return_index=True)
        links += [(int(node[i]), int(node[j])) for j in near[first]]
        group[np.isin(group, joined)] = group[i]
    return links


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by near-equal texts.

    Two documents are linked when their sets of ``words``-word shingles share at
    least ``percent`` per cent of their union. Reads ``doc_id`` (an integer) and
    ``text`` and ignores other columns. Returns a row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over links)
    and ``kept`` (it is that document). A null, empty or blank text has no
    shingles and no link. Rows with the same ``doc_id`` count as one document. A
    row without ``doc_id`` has no link and a null ``component_id``, and is kept.
    """
    spark = docs.sparkSession
    matches = least_matches(percent / 100)
    signed = write_table(signed_documents(docs, words), run_dir(spark, "signatures"))
    equal = signed.where("n_shingles > 0 and doc_id is not null").groupBy("first", "second", "signature").agg(
        F.min("doc_id").alias("node"), F.max("n_shingles").alias("n_shingles")
    )
    classes = write_table(equal, run_dir(spark, "classes"))
    posted = write_table(postings(classes, matches), run_dir(spark, "blocks"))

    def collide(table: pa.Table) -> pa.Table:
        return table.filter(pa.array(_colliding(table, matches, percent))).select(["item", "left", "right", "first", "weight"])

    meeting = posted.join(classes.select("first", "n_shingles", "signature"), "first").groupBy("item", "left", "right")
    meeting = meeting.applyInArrow(collide, "item long, left int, right int, first long, weight long")
    meeting = write_table(meeting, run_dir(spark, "collisions"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            sets, offsets = shingle_sets(part.column("text"), words)
            first, _ = set_digests(sets, offsets)
            kept = pa.array(first == part.column("first").to_numpy())
            listed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(sets.view(np.int64)))
            columns = [*(part.column(c) for c in ("first", "node", "signature")), listed]
            yield pa.RecordBatch.from_arrays(columns, ["first", "node", "signature", "shingles"]).filter(kept)

    wanted = classes.join(meeting.select("first").distinct(), "first", "left_semi").select("node", "first", "signature")
    wanted = write_table(wanted, run_dir(spark, "candidates"))
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(checked_broadcast(wanted, WANTED_ROWS), "node")
    sets = texts.mapInArrow(gather, f"first long, node {_key(docs)}, signature array<int>, shingles array<long>")

    def link(table: pa.Table) -> pa.Table:
        a, b = zip(*found, strict=True) if (found := _links(table, matches, percent)) else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    links = meeting.join(sets, "first").groupBy("item", "left", "right").applyInArrow(link, "a long, b long")
    components = connected_components(links)
    of_class = classes.join(components, "node", "left").select("first", "second", F.coalesce("component", "node").alias("component"))
    linked = signed.where("n_shingles > 0 and doc_id is not null").join(of_class, ["first", "second"])
    alone = signed.where("n_shingles = 0 or doc_id is null").withColumn("component", F.col("doc_id"))
    return linked.select(*alone.columns).unionByName(alone).select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"), F.coalesce(F.col("doc_id") == F.col("component"), F.lit(True)).alias("kept")
    )
