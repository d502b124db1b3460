"""A manifest of a dataset as a tree of SHA-256 digests, with a proof for every row.

Every row is a leaf. The leaves of a group stand in order, and runs of
neighbours hash into parents until one node is left, the group's subroot. The
subroots hash into parents likewise until the root is left. Who knows the root
can check one row from its siblings alone.

A parent's digest is built by feeding its children to one hash. The states
that this hash passes through, one before each child, are copied and retained.
Replacing a child then means resuming the state at its slot with the
replacement and the siblings to its right; what stands to the left is never
hashed again.

Trees are built block by block. A task holds the subtree over one block of
leaves, and the blocks' top nodes are the leaves of the next level, until a
group has one block. Paths from the root then go down the same way, so no task
ever holds more than a block and one path.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epipanel.session import checked_broadcast, run_dir, write_table

# Levels of the tree that one task builds; a block then has ``arity ** BLOCK_LEVELS`` leaves.
BLOCK_LEVELS = 12

_PATH = "array<struct<left string, right string>>"


def digest(*columns: Column | str) -> Column:
    """SHA-256 of the columns, each as its byte count, a colon and its value, or as ``-`` where null."""
    return F.sha2(F.concat(*[_field(F.col(c) if isinstance(c, str) else c) for c in columns]), 256)


def _field(column: Column) -> Column:
    text = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


class Parent:
    """A node over some children, with the hash's state before each of them."""

    def __init__(self, children: list[str]):
        self.children = children
        state, self.before = sha256(), []
        for child in children:
            self.before.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def replaced(self, slot: int, child: str) -> str:
        """The digest with another child in one slot."""
        state = self.before[slot].copy()
        state.update("".join([child, *self.children[slot + 1 :]]).encode())
        return state.hexdigest()

    def siblings(self, slot: int) -> str:
        return "".join(self.children[:slot] + self.children[slot + 1 :])


def grow(leaves: list[str], arity: int, height: int) -> list[list[Parent]]:
    """The parents over a row of leaves, level by level, ``height`` levels high."""
    levels = []
    nodes = leaves
    for _ in range(height):
        levels.append([Parent(nodes[i : i + arity]) for i in range(0, len(nodes), arity)])
        nodes = [parent.digest for parent in levels[-1]]
    return levels


def _height(leaves: int, arity: int, most: int) -> int:
    """Levels until one node is left, or ``most``."""
    height = 0
    while leaves > 1 and height < most:
        leaves, height = -(-leaves // arity), height + 1
    return height


def _ranked(leaves: DataFrame) -> DataFrame:
    """Rows with ``position``, their place in the group from 0, and ``total``, its number of rows.

    Ranges of rows are sorted by themselves; only their sizes are added up
    across ranges, so a group of any size is ranked without one task reading it.
    """
    spark = leaves.sparkSession
    ranged = leaves.repartitionByRange("group", "key", "leaf").sortWithinPartitions("group", "key", "leaf")
    stored = write_table(ranged.withColumn("at", F.monotonically_increasing_id()), run_dir(spark, "leaves"))
    stored = stored.withColumn("part", F.shiftright("at", 33))
    sizes = stored.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    group = Window.partitionBy("group")
    before = F.sum("size").over(group.orderBy("part")) - F.col("size")
    starts = sizes.select(F.col("group").alias("g"), F.col("part").alias("p"), (before - F.col("first")).alias("shift"), F.sum("size").over(group).alias("total"))
    same = F.col("group").eqNullSafe(F.col("g")) & (F.col("part") == F.col("p"))
    return stored.join(checked_broadcast(starts), same).withColumn("position", F.col("at") + F.col("shift")).drop("at", "part", "g", "p", "shift")


def manifest(rows: DataFrame, leaf: Column, group: str, key: str, claimed: Column | None = None, arity: int = 2) -> DataFrame:
    """Digests, proof and check of every row.

    ``leaf`` is the digest of a row, such as ``digest`` of its columns. Rows of one
    ``group`` stand in ascending order of ``key`` (null first, equal keys by their
    leaf); every ``arity`` neighbours make a parent. Subroots stand in order of their
    group (null first) and grow into the root in the same way. ``claimed`` is the digest of the
    row as someone else presents it; where it is null, the row's own is checked.

    Returns the key, ``leaf``, the group's ``subroot``, the ``root``, ``proof_sha256``,
    the digest of all siblings from the leaf up, ``folded_root``, the root recomputed
    from the claimed leaf and the siblings, and ``verified``, whether it equals ``root``.
    An empty table has no rows; repeated rows are leaves of their own. Other columns are
    ignored.
    """
    spark = rows.sparkSession
    other = F.lit(None).cast("string") if claimed is None else claimed
    taken = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), leaf.alias("leaf"), other.alias("claimed"))
    levels, subroots = _climb(write_table(taken, run_dir(spark, "digests")), arity)
    whole = subroots.select(F.lit(0).alias("group"), F.col("group").alias("key"), "leaf")
    upper, root = _climb(write_table(whole, run_dir(spark, "subroots")), arity)
    paths = root.select("group", F.col("position").alias("block"), F.col("leaf").alias("subroot"), F.array().cast(_PATH).alias("path"), F.col("leaf").alias("root"))
    for nodes in reversed(upper):
        paths = write_table(_lower_paths(nodes, paths, arity), run_dir(spark, "paths"))
    tops = upper[0].select(F.col("key").alias("group"), F.col("position").alias("block"), F.col("leaf").alias("subroot"))
    paths = tops.join(paths.select("block", "path", "root"), "block").withColumn("block", F.lit(0).cast("long"))
    for nodes in levels[:0:-1]:
        paths = write_table(_lower_paths(nodes, paths, arity), run_dir(spark, "paths"))
    return _proofs(levels[0], paths, arity).withColumnRenamed("key", key)


def _climb(leaves: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """The leaves of every level of blocks, lowest first, and the top node of every group."""
    size = arity**BLOCK_LEVELS
    levels = [_ranked(leaves).withColumn("block", F.expr(f"position div {size}"))]
    while not levels[-1].where(F.col("total") > size).isEmpty():
        levels.append(write_table(_tops(levels[-1], arity, size), run_dir(leaves.sparkSession, "nodes")))
    return levels, _tops(levels[-1], arity, size)


def _tops(nodes: DataFrame, arity: int, size: int) -> DataFrame:
    """The top node of every block, as the leaves of the next level."""

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        total = block.column("total")[0].as_py()
        leaves = block.column("leaf").to_pylist()
        levels = grow(leaves, arity, _height(total, arity, BLOCK_LEVELS))
        place = block.column("block")[0].as_py()
        node = levels[-1][0].digest if levels else leaves[0]
        return pa.table({"group": block.column("group")[:1], "block": [place // size], "position": [place], "total": [-(-total // size)], "leaf": [node]})

    kind = nodes.schema["group"].dataType.simpleString()
    found = nodes.select("group", "block", "position", "total", "leaf").groupBy("group", "block")
    return found.applyInArrow(top, f"group {kind}, block long, position long, total long, leaf string")


def _lower_paths(nodes: DataFrame, paths: DataFrame, arity: int) -> DataFrame:
    """Paths that start at every node, from the paths that start at their blocks' top nodes."""

    def extend(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        levels = grow(block.column("leaf").to_pylist(), arity, _height(block.column("total")[0].as_py(), arity, BLOCK_LEVELS))
        upper = above.column("path")[0].as_py()
        found = []
        for place in range(block.num_rows):
            steps = []
            for parents in levels:
                place, slot = divmod(place, arity)
                children = parents[place].children
                steps.append({"left": "".join(children[:slot]), "right": "".join(children[slot + 1 :])})
            found.append(steps + upper)
        same = {name: [above.column(name)[0].as_py()] * block.num_rows for name in ("subroot", "root")}
        path = pa.array(found, above.schema.field("path").type)
        return pa.table({"group": block.column("group"), "block": block.column("position"), "subroot": same["subroot"], "path": path, "root": same["root"]})

    kind = nodes.schema["group"].dataType.simpleString()
    pairs = nodes.groupBy("group", "block").cogroup(paths.groupBy("group", "block"))
    return pairs.applyInArrow(extend, f"group {kind}, block long, subroot string, path {_PATH}, root string")


def _proofs(leaves: DataFrame, paths: DataFrame, arity: int) -> DataFrame:
    """Proof and folded root of every leaf, block by block."""

    def prove(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        own = block.column("leaf").to_pylist()
        levels = grow(own, arity, _height(block.column("total")[0].as_py(), arity, BLOCK_LEVELS))
        root, subroot = above.column("root")[0].as_py(), above.column("subroot")[0].as_py()
        upper, top = [], levels[-1][0].digest if levels else own[0]
        for step in above.column("path")[0].as_py():  # the block's own slot, between what stands left and right of it
            parent = Parent([step["left"], top, step["right"]])
            upper.append(parent)
            top = parent.digest
        beyond = "".join(parent.siblings(1) for parent in upper)
        proofs, folded = [], []
        for place, claimed in enumerate(block.column("claimed").to_pylist()):
            node, siblings = claimed or own[place], []
            for parents in levels:
                place, slot = divmod(place, arity)
                siblings.append(parents[place].siblings(slot))
                node = parents[place].replaced(slot, node)
            for parent in upper:
                node = parent.replaced(1, node)
            proofs.append(sha256("".join([*siblings, beyond]).encode()).hexdigest())
            folded.append(node)
        n = len(own)
        columns = [block.column("key"), own, [subroot] * n, [root] * n, proofs, folded, [node == root for node in folded]]
        return pa.table(columns, ["key", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    pairs = leaves.groupBy("group", "block").cogroup(paths.groupBy("group", "block"))
    kind = leaves.schema["key"].dataType.simpleString()
    return pairs.applyInArrow(prove, f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
