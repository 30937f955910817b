"""Deals documents into shards of near equal size, equal texts together.

Documents with equal texts are one indivisible group. Groups go, largest first,
into the shard with the least room that still takes them (best-fit decreasing);
shards are kept by their room in a balanced tree. With a given number of shards,
only groups that are large for one are placed one by one. All others are first
gathered into bundles by a hash, so what is placed depends on the number of shards,
not of documents. With a given capacity, groups are dealt by a hash to tasks that
each fill shards of their own. At most one shard of a task stays half empty; only
these are packed again.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuetally.llm import common
from venuetally.session import materialize

SHARDS = 8

# Groups over 1/PARTS of a shard are placed one by one, the others in bundles
# of about a quarter of that.
PARTS = 64

# Groups that one task places, on average.
GROUPS_AT_ONCE = 1 << 18

# A group with over 1 / HOT_SHARE of all rows is joined by broadcast.
HOT_SHARE = 500

# Entries of a leaf of the tree.
LEAF = 512


class RoomTree:
    """Shards by their room, in a balanced search tree of two levels."""

    def __init__(self) -> None:
        self.leaves: list[list[tuple[int, int]]] = []

    def add(self, room: int, shard: int) -> None:
        entry = (room, shard)
        if not self.leaves:
            self.leaves.append([entry])
            return
        at = max(0, bisect_right(self.leaves, [entry]) - 1)
        leaf = self.leaves[at]
        insort(leaf, entry)
        if len(leaf) > LEAF:
            self.leaves[at:at + 1] = [leaf[:LEAF // 2], leaf[LEAF // 2:]]

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room of ``size`` or more."""
        at = max(0, bisect_right(self.leaves, [(size, -1)]) - 1)
        while at < len(self.leaves):
            place = bisect_left(self.leaves[at], (size, -1))
            if place < len(self.leaves[at]):
                return self._remove(at, place)
            at += 1
        return None

    def take_emptiest(self) -> tuple[int, int]:
        """Remove and return the shard with the most room."""
        return self._remove(len(self.leaves) - 1, len(self.leaves[-1]) - 1)

    def _remove(self, at: int, place: int) -> tuple[int, int]:
        entry = self.leaves[at].pop(place)
        if not self.leaves[at]:
            del self.leaves[at]
        return entry


def best_fit(sizes: list[int], capacity: int, shards: int | None = None) -> list[int]:
    """Shard of each of ``sizes``, which must be in descending order.

    Without ``shards``, a new shard opens when none has room. With it, there
    are that many from the start; what fits none goes to the emptiest.
    """
    tree, opened, placed = RoomTree(), shards or 0, []
    for shard in range(opened):
        tree.add(capacity, shard)
    for size in sizes:
        found = tree.take(size)
        if not found and shards:
            found = tree.take_emptiest()
        elif not found:
            found, opened = (capacity, opened), opened + 1
        tree.add(found[0] - size, found[1])
        placed.append(found[1])
    return placed


def even_capacity(sizes: list[int], total: int, shards: int) -> int:
    """Size of a shard if all are even, but for groups too large for that,
    which take one each. ``sizes`` holds the largest in descending order."""
    for size in sizes:
        if shards == 1 or size * shards <= total:
            break
        total, shards = total - size, shards - 1
    return max(1, math.ceil(total / shards))


def sized(docs: DataFrame) -> DataFrame:
    """doc_id, size (bytes of the text plus 1), text_crc32 and group (equal for equal texts)."""
    text = common.text_or_empty()
    return docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group"))


def fill_shards(rows: DataFrame, capacity: int) -> DataFrame:
    """``rows`` of ``sized`` with column shard: as few shards of ``capacity`` as best fit finds."""
    groups = materialize(rows.groupBy("group").agg(F.sum("size").alias("size"), F.count("*").alias("rows")), "groups")
    n_groups, n_rows = groups.agg(F.count("*"), F.coalesce(F.sum("rows"), F.lit(0))).first()
    tasks = max(1, math.ceil(n_groups / GROUPS_AT_ONCE))

    def fill(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["size", "group"], ascending=[False, True])
        return part.assign(place=best_fit(part["size"].tolist(), capacity))

    placed = materialize(groups.withColumn("task", F.pmod(F.xxhash64("group"), F.lit(tasks)))
                         .groupBy("task").applyInPandas(fill, "group long, size long, rows long, task long, place int"), "placed")
    # The last shard of each task: the only one that can be half empty.
    last = (placed.groupBy("task", "place").agg(F.sum("size").alias("size")).groupBy("task")
            .agg(F.max("place").alias("place"), F.max_by("size", "place").alias("size")).collect())
    last.sort(key=lambda t: (-t["size"], t["task"]))
    open_ = [t for t in last if 2 * t["size"] <= capacity]
    shared = dict(zip((t["task"] for t in open_), best_fit([t["size"] for t in open_], capacity)))
    first, numbers = max(shared.values(), default=-1) + 1, []
    for t in last:
        numbers.append((t["task"], t["place"], first, shared.get(t["task"], first + t["place"])))
        first += t["place"] + (t["task"] not in shared)
    tasks_ = rows.sparkSession.createDataFrame(numbers, "task long, last int, first int, last_shard int")
    shard = F.when(F.col("place") == F.col("last"), F.col("last_shard")).otherwise(F.col("first") + F.col("place"))
    numbered = placed.join(F.broadcast(tasks_), "task").select("group", "rows", shard.alias("shard"))
    hot = F.col("rows") * HOT_SHARE > n_rows
    few = F.broadcast(numbered.filter(hot).drop("rows"))
    return rows.join(few, "group").unionByName(
        rows.join(few, "group", "left_anti").join(numbered.filter(~hot).drop("rows"), "group"))


def shard_documents(docs: DataFrame, shards: int | None = SHARDS, capacity: int | None = None) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (from 0 in each shard) of all documents.

    Give the number of ``shards`` to fill them evenly, or None and the
    ``capacity`` in bytes to use as few shards of it as best fit finds; a group
    larger than a shard then has one to itself. Null texts count as empty.
    Repeated rows belong to the same group and have a slot each; an empty table
    gives no rows. Other columns of ``docs`` are not read.
    """
    rows = materialize(sized(docs), "sized")
    if capacity:
        dealt = fill_shards(rows, capacity).select("doc_id", "size", "text_crc32", "shard")
        return common.number_within(dealt, ["shard"], ["doc_id"], "slot")
    groups = materialize(rows.groupBy("group").agg(F.sum("size").alias("size")), "groups")
    total = groups.agg(F.sum("size")).first()[0] or 1
    full = math.ceil(total / shards)
    large = F.col("size") * PARTS > full
    bundles = max(1, 4 * PARTS * math.ceil(total / full))
    bundle = F.pmod(F.xxhash64("group"), F.lit(bundles))

    # (large, key): a large group by itself, or a bundle of small ones. There are
    # at most PARTS large groups and 4 * PARTS bundles for each shard.
    items = (groups.groupBy(large.alias("large"), F.when(large, F.col("group")).otherwise(bundle).alias("key"))
             .agg(F.sum("size").alias("size")).collect())
    items.sort(key=lambda i: (-i["size"], i["large"], i["key"]))
    sizes = [i["size"] for i in items]
    placed = best_fit(sizes, even_capacity(sizes, total, shards), shards)

    spark = docs.sparkSession
    schema = "key long, shard int"
    table = lambda which: spark.createDataFrame(
        [(i["key"], s) for i, s in zip(items, placed) if i["large"] == which], schema)
    alone = F.broadcast(table(True).select(F.col("key").alias("group"), F.col("shard").alias("__alone")))
    together = F.broadcast(table(False).select(F.col("key").alias("__bundle"), F.col("shard").alias("__together")))
    dealt = (rows.withColumn("__bundle", bundle).join(alone, "group", "left").join(together, "__bundle", "left")
             .select("doc_id", "size", "text_crc32", F.coalesce("__alone", "__together").alias("shard")))
    return common.number_within(dealt, ["shard"], ["doc_id"], "slot")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes, equal texts together."""
    dealt = shard_documents(common.read_table(spark, tables_dir, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
