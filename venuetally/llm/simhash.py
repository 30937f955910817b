"""Finds near-duplicate documents by their SimHash fingerprints.

Fingerprints at most ``distance`` bits apart are linked, and everything that
links connect is one group. Equal fingerprints are merged first. The 64 bits are
then cut into ``distance + 3`` blocks: two linked fingerprints agree in three of
them at least, so each fingerprint is sent once for every choice of three blocks
to where all that agree in these meet. There, they are sorted by Gray rank, which
puts fingerprints with common leading bits side by side. Shared bit patterns form
the upper nodes of an index; the search compares nodes from the top, adds up
their differences, and leaves out whole groups once these exceed the distance.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuetally.llm import common
from venuetally.session import materialize

SHINGLE_WORDS = 3
DISTANCE = 2
SEED = 42
BITS = 64

# Bits that each level of the index adds to the patterns of the level above.
LEVEL_BITS = 8

# Node pairs compared, and shingles counted, at once: bounds a task's memory.
PAIRS_AT_ONCE = 1 << 20
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, repeats included; 0 without words.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer
    words is one shingle.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words))) if len(found) > words else iter([found])
    counts, n = np.zeros(BITS, dtype=np.int64), 0
    while some := list(itertools.islice(shingles, SHINGLES_AT_ONCE)):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in some], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(some)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (a 64-bit long) of every whole text."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select("doc_id", simhash("text").alias("fingerprint"))


def block_masks(distance: int) -> list[int]:
    """Masks of all choices of three among ``distance + 3`` blocks of the bits."""
    edges = np.linspace(0, BITS, distance + 4).round().astype(int).tolist()
    blocks = [(1 << high) - (1 << low) for low, high in itertools.pairwise(edges)]
    return [a | b | c for a, b, c in itertools.combinations(blocks, 3)]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give all that the pairs (a, b) connect the smallest of their labels."""
    while True:
        one, other = label[a], label[b]
        apart = one != other
        if not apart.any():
            return label
        np.minimum.at(label, np.maximum(one, other)[apart], np.minimum(one, other)[apart])
        while (label != label[label]).any():
            label = label[label]


def search(group: np.ndarray, codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each group: codes and the first code that they connect to.

    Level 0 of the index has a node for each group; each further level splits
    nodes by the next ``LEVEL_BITS`` bits. A pair of nodes carries the number of
    bits in which their patterns differ so far.
    """
    order = np.lexsort((gray_rank(codes), group))
    group, codes = group[order], codes[order]
    new = np.ones(len(codes), dtype=bool)
    new[1:] = group[1:] != group[:-1]
    starts = [np.flatnonzero(new)]
    for used in range(LEVEL_BITS, BITS + 1, LEVEL_BITS):
        pattern = codes >> np.uint64(BITS - used)
        new[1:] |= pattern[1:] != pattern[:-1]
        starts.append(np.flatnonzero(new))
    label = np.arange(len(starts[-1]))
    nodes = np.arange(len(starts[0]))
    waiting = [(0, nodes, nodes, np.zeros(len(nodes), dtype=np.int64))]
    while waiting:
        level, a, b, differ = waiting.pop()
        if level == len(starts) - 1:
            label = _merge(label, a, b)
            continue
        below = np.append(np.searchsorted(starts[level + 1], starts[level]), len(starts[level + 1]))
        size = (below[a + 1] - below[a]) * (below[b + 1] - below[b])
        ends = np.cumsum(size)
        if len(a) > 1 and ends[-1] > PAIRS_AT_ONCE:
            half = len(a) // 2
            waiting += [(level, a[half:], b[half:], differ[half:]), (level, a[:half], b[:half], differ[:half])]
            continue
        pair = np.repeat(np.arange(len(a)), size)
        place = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - size, size)
        width = (below[b + 1] - below[b])[pair]
        one, other = below[a][pair] + place // width, below[b][pair] + place % width
        shift = np.uint64(BITS - LEVEL_BITS * (level + 1))
        at = starts[level + 1]
        bits = (codes[at[one]] ^ codes[at[other]]) >> shift & np.uint64((1 << LEVEL_BITS) - 1)
        total = differ[pair] + np.bitwise_count(bits)
        near = (total <= distance) & (one <= other)
        if level + 1 == len(starts) - 1:
            near &= one < other
        if near.any():
            waiting.append((level + 1, one[near], other[near], total[near]))
    linked = np.flatnonzero(label != np.arange(len(label)))
    found = codes[starts[-1]]
    return found[linked], found[label[linked]]


def near_links(codes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all of ``codes`` (fingerprint) within ``distance`` bits.

    At most one link for each fingerprint and choice of blocks. What agrees in
    three blocks differs only in the bits of the others, so a group has no more
    different fingerprints than these allow, however many documents share them.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in block_masks(distance)]
    keys = F.explode(F.array(*(F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared"))
                               for i, m in enumerate(masks))))
    sent = (codes.select("fingerprint", keys.alias("key")).select("key.*", "fingerprint")
            .repartition("blocks", "shared").sortWithinPartitions("blocks", "shared"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), dtype=np.int64)
        for batch in itertools.chain(batches, [None]):
            if batch is None:
                ready = held
            else:
                held = np.hstack([held, np.array([c.to_numpy().astype(np.int64) for c in batch.columns])])
                # The last group may go on in the next batch.
                last = np.flatnonzero((held[:2] != held[:2, -1:]).any(axis=0)) if held.size else np.array([], int)
                cut = last[-1] + 1 if len(last) else 0
                ready, held = held[:, :cut], held[:, cut:]
            if ready.shape[1] > 1:
                group = np.append(0, np.cumsum((ready[:2, 1:] != ready[:2, :-1]).any(axis=0)))
                shared = np.bincount(group)[group] > 1
                a, b = search(group[shared], ready[2][shared].view(np.uint64), distance)
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], names=["a", "b"])

    return sent.mapInArrow(links, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """(node, root): for each linked node the smallest node that links lead to.

    Alternates two steps until nothing changes: all larger neighbours of a node
    link to its smallest neighbour, then all smaller ones do. Every step is an
    aggregation and a join, so no node's links meet in one task, and each round
    is written to the shared folder.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())

    def hang(edges: DataFrame) -> DataFrame:
        """Link each node's neighbours in ``root`` to the smallest of them."""
        return edges.join(edges.groupBy("node").agg(F.min("root").alias("low")), "node")

    edges = materialize(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                        .filter("node != root").distinct(), "links")
    before = None
    while (now := state(edges)) != before:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        larger = (hang(both).filter("root > node")
                  .select(F.col("root").alias("node"), F.least("node", "low").alias("root")).distinct())
        larger = materialize(larger, "links")
        smaller = hang(larger).select(F.explode(F.array(
            F.struct("node", F.col("low").alias("root")),
            F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("e")).select("e.*")
        before, edges = now, materialize(smaller.filter("node != root").distinct(), "links")
    return edges


def smallest_in_groups(prints: DataFrame, key: str, distance: int) -> DataFrame:
    """fingerprint and component_id: the smallest ``key`` of its group, for each fingerprint."""
    codes = materialize(prints.groupBy("fingerprint").agg(F.min(key).alias("first")), "codes")
    groups = connected(near_links(codes.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    rooted = codes.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return materialize(rooted.join(smallest, "root").select("fingerprint", "component_id"), "groups")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of every document.

    component_id is the smallest doc_id of the group. Texts without words,
    null ones included, share fingerprint 0. Repeated rows are returned each;
    an empty table gives no rows. Other columns of ``docs`` are not read.
    """
    prints = materialize(fingerprints(docs, words), "fingerprints")
    ids = smallest_in_groups(prints, "doc_id", distance)
    return prints.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group, the document
    with the smallest doc_id stays, once. Rows are told apart by doc_id and text,
    so different texts may share a doc_id or have none; in a group, those without
    one come last. All columns stay."""
    # The row as a key that sorts: without doc_id or not, doc_id, hash of the text.
    key = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    prints = fingerprints(docs.select(key.alias("doc_id"), "text"), words)
    kept = (smallest_in_groups(materialize(prints, "fingerprints"), "doc_id", distance)
            .select("component_id.id", "component_id.hash").distinct())
    hashed = docs.withColumn("__hash", F.xxhash64("text"))
    same = hashed["doc_id"].eqNullSafe(kept["id"]) & (hashed["__hash"] == kept["hash"])
    return hashed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "__hash"]).select(docs.columns)


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(common.read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
