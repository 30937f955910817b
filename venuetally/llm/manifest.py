"""A Merkle manifest of a dataset: one root digest, and a proof for each row.

The rows of a group, in order, are the leaves of the group's tree: every three
neighbours are hashed to a node of the next level, until one is left. The groups'
digests, in order of the groups, are the leaves of a last tree, which ends in the root.

Nodes are labelled in the order in which they can be computed. A sweep over the labels
takes the digests of a node's children from a priority queue and sends the node's own
digest to its parent; a second sweep, in reverse, sends each node the part of the proof
that all leaves below it share. A task sweeps a stretch of neighbouring leaves, whose
queue holds a few messages for each level; digests for nodes above it go through Spark's
shuffle to the task that holds their neighbours. So no tree meets in one task.
"""

from __future__ import annotations

import hashlib
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuetally.session import materialize

CHILDREN = 3

# Levels that one task computes, over 3 ** 7 = 2,187 leaves.
LEVELS = 7
STRETCH = CHILDREN ** LEVELS

# Stands for the node's own digest in a step of a proof.
OWN = "*"

# The last leaf below a node, its level, and its place in the level.
Label = tuple[int, int, int]


def digest_of(*values: Column) -> Column:
    """SHA-256, in hex, of the values: each as its length in UTF-8 bytes, a colon and the
    value as text; a null value as a hyphen."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and a proof."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.replace(step, F.lit(OWN), own), 256))


def _label(level: int, place: int, leaves: int) -> Label:
    return min((place + 1) * CHILDREN ** level, leaves) - 1, level, place


def _height(size: int) -> int:
    """Levels above the leaves in the part of a tree of ``size`` leaves that one task computes."""
    height = 0
    while CHILDREN ** height < size and height < LEVELS:
        height += 1
    return height


def rise(leaves: list[str], height: int) -> tuple[str, dict[Label, list[str]]]:
    """The digest ``height`` levels above the leaves, and the children's digests of every node."""
    queue: list[tuple[Label, int, str]] = []
    children: dict[Label, list[str]] = {}

    def send(level: int, place: int, digest: str) -> None:
        heappush(queue, (_label(level + 1, place // CHILDREN, len(leaves)), place, digest))

    top = leaves[0]
    for leaf, digest in enumerate(leaves if height else []):
        send(0, leaf, digest)
        while queue and queue[0][0][0] == leaf:
            label = queue[0][0]
            children[label] = []
            while queue and queue[0][0] == label:
                children[label].append(heappop(queue)[2])
            top = hashlib.sha256("".join(children[label]).encode()).hexdigest()
            if label[1] < height:
                send(*label[1:], top)
    return top, children


def sink(count: int, height: int, children: dict[Label, list[str]], proof: list[str]) -> list[list[str]]:
    """The proof of each of ``count`` leaves, given that of the node ``height`` levels above."""
    proofs: list[list[str]] = [[]] * count
    queue = [(tuple(-x for x in _label(height, 0, count)), proof)]
    while queue:
        label, proof = heappop(queue)
        last, level, place = (-x for x in label)
        if not level:
            proofs[place] = proof
            continue
        digests = children[last, level, place]
        for i in range(len(digests)):
            step = "".join(digests[:i]) + OWN + "".join(digests[i + 1:])
            below = _label(level - 1, place * CHILDREN + i, count)
            heappush(queue, (tuple(-x for x in below), [step, *proof]))
    return proofs


def _placed(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add the place of each row in its tree and the tree's size, and write the table.

    Rows are sorted over all tasks; a tree of any size lies in as many of them as it fills.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The id counts up within each task and holds the task's number in its upper bits.
    written = materialize(rows.repartitionByRange(parts, tree, *order).sortWithinPartitions(tree, *order)
                          .withColumn("__id", F.monotonically_increasing_id())
                          .withColumn("__task", F.shiftright("__id", 33)), "placed")
    whole = Window.partitionBy(tree)
    before = whole.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = (written.groupBy(tree, "__task").agg(F.min("__id").alias("__first"), F.count("*").alias("__rows"))
             .select(tree, "__task", (F.coalesce(F.sum("__rows").over(before), F.lit(0)) - F.col("__first")).alias("__shift"),
                     F.sum("__rows").over(whole).alias("__size")))
    return (written.join(tasks, [tree, "__task"])
            .withColumn("__place", F.col("__id") + F.col("__shift")).drop("__id", "__task", "__shift"))


def _in_order(table: pa.Table) -> pa.Table:
    return table.sort_by("__place")


NODES = "__tree string, __place long, __size long, __digest string"


def _tops(nodes: DataFrame) -> DataFrame:
    """The node above each stretch of neighbours, with its place among those of its tree."""
    def top(table: pa.Table) -> pa.Table:
        table = _in_order(table)
        size = table["__size"][0].as_py()
        digest, _ = rise(table["__digest"].to_pylist(), _height(size))
        row = {"__tree": table["__tree"][0].as_py(), "__place": table["__place"][0].as_py() // STRETCH,
               "__size": -(-size // STRETCH), "__digest": digest}
        return pa.Table.from_pylist([row], table.select(["__tree", "__place", "__size", "__digest"]).schema)

    return (nodes.select("__tree", "__place", "__size", "__digest")
            .groupBy("__tree", F.floor(F.col("__place") / STRETCH)).applyInArrow(top, NODES))


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, the nodes above their stretches and so on, up to one node for each tree."""
    levels = [leaves]
    size = leaves.agg(F.max("__size")).first()[0] or 0
    while True:
        levels.append(materialize(_tops(levels[-1]), "nodes"))
        if size <= STRETCH:
            return levels
        size = -(-size // STRETCH)


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their proofs. ``tops`` holds the ``proof`` of each tree's last node,
    and more columns to hand down to the leaves."""
    handed = [f for f in tops.schema.fields if not f.name.startswith("__")]
    names = [f.name for f in handed]
    for nodes in reversed(levels[:-1]):
        kept = [c for c in nodes.columns if c not in names]
        schema = T.StructType([nodes.schema[c] for c in kept] + handed)

        def down(below: pa.Table, above: pa.Table) -> pa.Table:
            below, height = _in_order(below), _height(below["__size"][0].as_py()) if below.num_rows else 0
            if not below.num_rows:
                proofs = []
            else:
                _, children = rise(below["__digest"].to_pylist(), height)
                proofs = sink(below.num_rows, height, children, above["proof"][0].as_py())
            for name in names:
                column = pa.array(proofs, pa.list_(pa.string())) if name == "proof" else pa.array(
                    [above[name][0].as_py()] * below.num_rows, pa.string())
                below = below.append_column(name, column)
            return below

        tops = (nodes.select(kept).groupBy("__tree", F.floor(F.col("__place") / STRETCH))
                .cogroup(tops.select("__tree", "__place", *names).groupBy("__tree", "__place"))
                .applyInArrow(down, schema))
    return tops


def manifest(rows: DataFrame, group: str, key: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that hold their digest in ``leaf``.

    ``subroot`` is the digest of the row's group and ``root`` that of all rows.
    ``proof`` lists, from the leaf up, what is hashed at each level, with ``*`` in place
    of the digest from below; ``folded`` computes the root from it.

    Groups are ordered as text, the null group first; a group's rows by ``key``, null
    first, and rows of the same key by their digest, so that repeated rows do no harm. An
    empty table gives no rows. All columns of ``rows`` stay, but for those with the names
    of the new ones, which are replaced. They pass through every step: leave out long texts.
    """
    leaves = (rows.drop("subroot", "root", "proof")
              .withColumn("__digest", F.col("leaf"))
              .withColumn("__tree", F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0"))))
    trees = _climb(_placed(leaves, "__tree", [key, "leaf"]))
    groups = trees[-1].select(F.lit("").alias("__tree"), F.col("__tree").alias("name"), "__digest")
    last = _climb(_placed(groups, "__tree", ["name"]))
    top = last[-1].select("__tree", "__place", F.array().cast("array<string>").alias("proof"), F.col("__digest").alias("root"))
    subroots = materialize(_descend(last, top).select(
        F.col("name").alias("__tree"), F.lit(0).cast("long").alias("__place"), "proof", "root",
        F.col("__digest").alias("subroot")), "subroots")
    return _descend(trees, subroots).select(*(c for c in rows.columns if c not in ("subroot", "root", "proof")),
                                            "subroot", "root", "proof")
