"""A Merkle manifest of a table: a root that fixes every row, and a short proof for each one.

Rows are the leaves of one tree per group, and the groups' roots are the leaves of a last tree.  A
node is the SHA-256 of its up to eight children's digests, written as hex text.  Trees are kept as
append logs: a builder takes an aligned stretch of ``FANOUT ** height`` leaves and appends every node
when it is complete, so a subtree is one run of the log and builders work side by side.  Their roots
are the leaves of the next tier.  Where a node lies follows from the sizes of the subtrees before
it, so proofs find siblings by position.

Rows with null ids or groups are leaves like any other (nulls come first), a repeated row is a leaf
of its own, and an empty table has no proofs.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .tables import written

FANOUT = 8
BUILDER_HEIGHT = 4  # one builder completes up to 4,096 leaves
DIGEST = 64
PATH = "array<struct<before: string, after: string>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each as its UTF-8 length, ``:`` and value, or ``-`` where it is null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def node_digest(children: Sequence[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


def tree_height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    height = 0
    while FANOUT ** height < leaves:
        height += 1
    return height


def append_nodes(leaves: Sequence[str], height: int) -> list[str]:
    """All nodes over the leaves, in the order in which they are completed; the last one is the root."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(height)]
    for end, node in enumerate(leaves, 1):
        log.append(node)
        for level in range(height):
            waiting[level].append(node)
            if end < len(leaves) and end % FANOUT ** (level + 1):
                break
            node = node_digest(waiting[level])
            waiting[level] = []
            log.append(node)
    return log


def positions(level: int, leaves: int, height: int) -> np.ndarray:
    """Where the log holds the nodes of a level.

    When the last leaf below a node is in, every level up to the node's has complete or closed subtrees
    only, and the levels above still miss the node that covers this leaf.
    """
    width = FANOUT ** level
    ends = np.minimum(np.arange(1, -(-leaves // width) + 1, dtype=np.int64) * width, leaves)
    return sum(-(-ends // FANOUT ** j) for j in range(height + 1)) - (height - level) - 1


def sibling_paths(log: Sequence[str], leaves: int, height: int) -> list[list[dict[str, str]]]:
    """For every leaf, the digests before and after its ancestors within their runs, from the leaf up."""
    levels = []
    for level in range(height):
        nodes = [log[p] for p in positions(level, leaves, height).tolist()]
        runs = ["".join(nodes[i:i + FANOUT]) for i in range(0, len(nodes), FANOUT)]
        cut = [(runs[i // FANOUT], i % FANOUT * DIGEST) for i in range(len(nodes))]
        levels.append([{"before": run[:at], "after": run[at + DIGEST:]} for run, at in cut])
    return [[nodes[i // FANOUT ** level] for level, nodes in enumerate(levels)] for i in range(leaves)]


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``leaf_no`` and ``leaves``, the row's place in its tree by (place, leaf) and the tree's size.

    Rows are sorted in ranges, so a tree that holds most rows is spread over many tasks.
    """
    order = ["tree", F.col("place").asc_nulls_first(), "leaf"]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = written(ranged.withColumns({"range": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "manifest-leaves")
    ranges = ranged.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select("tree", "range", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("leaves"))
    return ranged.join(ranges, ["tree", "range"]).select("tree", (F.col("at") + F.col("shift")).alias("leaf_no"), "leaves", "leaf", "row")


def _append_tiers(rows: DataFrame, builder_height: int) -> list[tuple[DataFrame, DataFrame]]:
    """(leaves, logs) of every tier: one log row per builder, whose roots are the next tier's leaves."""
    stretch = FANOUT ** builder_height
    schema = "tree string, builder long, leaves long, height int, log array<string>"

    def build(key: tuple[pa.Scalar, ...], leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("leaf_no")
        total = leaves["leaves"][0].as_py()
        height = builder_height if total > stretch else tree_height(total)
        log = append_nodes(leaves["leaf"].to_pylist(), height)
        return pa.table({"tree": [key[0].as_py()], "builder": [key[1].as_py()], "leaves": pa.array([total], pa.int64()),
                         "height": pa.array([height], pa.int32()), "log": [log]})

    tiers = []
    largest = rows.agg(F.max("leaves")).first()[0] or 0
    while True:
        rows = rows.withColumn("builder", F.floor(F.col("leaf_no") / stretch))
        logs = written(rows.select("tree", "builder", "leaf_no", "leaves", "leaf").groupBy("tree", "builder").applyInArrow(build, schema), "manifest-log")
        tiers.append((rows, logs))
        if largest <= stretch:
            return tiers
        largest = -(-largest // stretch)
        rows = logs.select("tree", F.col("builder").alias("leaf_no"), F.ceil(F.col("leaves") / stretch).alias("leaves"),
                           F.element_at("log", -1).alias("leaf"), F.lit(None).cast("int").alias("row"))


def _extend_paths(tiers: list[tuple[DataFrame, DataFrame]], above: DataFrame) -> DataFrame:
    """(tree, leaf_no, leaf, row, top, root, path) of the lowest tier, where ``above`` continues every tree's path."""

    def extract(leaves: pa.Table, logs: pa.Table) -> pa.Table:
        leaves, log = leaves.sort_by("leaf_no"), logs.to_pylist()[0]
        paths = sibling_paths(log["log"], leaves.num_rows, log["height"])
        kept = leaves.select(["tree", "leaf_no", "leaf", "row"])
        for name in ("top", "root"):
            kept = kept.append_column(name, pa.array([log[name]] * leaves.num_rows, pa.string()))
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return kept.append_column("path", pa.array([path + log["path"] for path in paths], kind))

    for rows, logs in reversed(tiers):
        above = above.select("tree", F.col("leaf_no").alias("builder"), "top", "root", "path")
        logs = logs.select("tree", "builder", "height", "log").join(above, ["tree", "builder"])
        schema = StructType(rows.select("tree", "leaf_no", "leaf", "row").schema.fields + above.select("top", "root", "path").schema.fields)
        above = rows.drop("leaves").groupBy("tree", "builder").cogroup(logs.groupBy("tree", "builder")).applyInArrow(extract, schema)
    return above


def prove_rows(rows: DataFrame, group: Column, order: Column, leaf: Column, keep: Column, builder_height: int = BUILDER_HEIGHT) -> DataFrame:
    """Build the manifest and return every row's proof.

    Leaves are sorted by ``order`` within their ``group``, groups by UTF-8 bytes.  Returns (row, leaf,
    subroot, root, path), with ``keep`` as ``row``: ``fold(leaf, path)`` gives the root.
    """
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    leaves = _numbered(rows.select(tree.alias("tree"), order.alias("place"), leaf.alias("leaf"), keep.alias("row")))
    trees = _append_tiers(leaves, builder_height)
    subroots = trees[-1][1].select(F.lit("").alias("tree"), F.col("tree").alias("place"), F.element_at("log", -1).alias("leaf"), F.col("tree").alias("row"))
    top = _append_tiers(_numbered(subroots), builder_height)
    start = top[-1][1].select("tree", F.lit(0).cast("long").alias("leaf_no"), F.lit("").alias("top"), F.element_at("log", -1).alias("root"),
                              F.array().cast(PATH).alias("path"))
    groups = written(_extend_paths(top, start), "manifest-groups")
    above = groups.select(F.col("row").alias("tree"), F.lit(0).cast("long").alias("leaf_no"), F.col("leaf").alias("top"), "root", "path")
    return _extend_paths(trees, above).select("row", "leaf", F.col("top").alias("subroot"), "root", "path")
