"""Approximate nearest vectors by inner product, with an inverted multi-index.

Vectors are cut in two halves, each of which has its own set of centroids. A vector
belongs to the cell of its two nearest centroids, so few centroids make many cells. A
query visits cells in the order of its summed inner products with the two centroids:
a heap gives the next best pair without computing all sums. The vectors in the visited
cells are then compared in full.

How many cells a query must visit for the wanted recall is measured when the index is
fitted, on a bounded sample. The index itself holds every vector. Neighbours in the whole
table are nearer than those in the sample and so lie in cells visited earlier.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuetally.llm import common
from venuetally.session import materialize

NEAREST = 20

# Centroids of each half. The cells of one first centroid fill the bits of a long.
CENTROIDS = 64

# Vectors on which the index is fitted, those that serve as queries then, and the share of
# their nearest others that must lie in the visited cells.
SAMPLE = 20_000
SAMPLE_QUERIES = 300
RECALL = 0.97
ROUNDS = 12

# Vectors of one piece of the index, and queries that meet it in one task.
PIECE = 16_384
QUERIES = 32_768

# Queries, and pairs of vectors, that are compared in one step.
QUERIES_AT_ONCE = 512
PAIRS_AT_ONCE = 200_000

SCORES = "query_id long, vec_id long, score double"


class Index(NamedTuple):
    """Centroids of the two halves and the number of cells that a query visits."""

    halves: tuple[np.ndarray, np.ndarray]
    visits: int

    @property
    def dims(self) -> int:
        return sum(h.shape[1] for h in self.halves)

    def split(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = self.halves[0].shape[1]
        return vectors[:, :first], vectors[:, first:]

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The two nearest centroids of each vector."""
        return tuple(nearest_centroids(v, c) for v, c in zip(self.split(vectors), self.halves))


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centroids.T - (centroids ** 2).sum(axis=1) / 2, axis=1)


def centroids(vectors: np.ndarray, count: int, rounds: int = ROUNDS) -> np.ndarray:
    """``count`` centroids by Lloyd's method, begun with different vectors of the sample.
    If it has fewer, the rest are zero vectors."""
    different = np.unique(vectors, axis=0)
    means = np.zeros((count, vectors.shape[1]))
    start = different[np.random.default_rng(0).permutation(len(different))[:count]]
    means[:len(start)] = start
    for _ in range(rounds):
        own = nearest_centroids(vectors, means)
        sizes = np.bincount(own, minlength=count)
        sums = np.zeros_like(means)
        np.add.at(sums, own, vectors)
        means[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return means


def fit(sample: np.ndarray, k: int = NEAREST, recall: float = RECALL) -> Index:
    """An index fitted on a sample of vectors, one in each row."""
    half = sample.shape[1] // 2
    index = Index((centroids(sample[:, :half], CENTROIDS), centroids(sample[:, half:], CENTROIDS)), 0)
    queries = sample[:SAMPLE_QUERIES]
    scores = queries @ sample.T
    scores[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :min(k, len(sample) - 1)]
    a, b = (q @ c.T for q, c in zip(index.split(queries), index.halves))
    sums = (a[:, :, None] + b[:, None, :]).reshape(len(queries), -1)
    first, second = index.cells(sample)
    found = np.take_along_axis(sums, (first * CENTROIDS + second)[best], axis=1)
    # Cells that come before a neighbour's cell, or with it.
    before = np.array([np.searchsorted(np.sort(-s), -f, side="right") for s, f in zip(sums, found)])
    visits = int(np.ceil(np.quantile(before, recall, method="higher"))) if before.size else 1
    return index._replace(visits=visits)


def visited(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, visits: int, least: int) -> np.ndarray:
    """The cells that a query visits: for each first centroid, a bit for each second one.

    ``first`` and ``second`` are its inner products with the centroids and ``sizes`` the
    vectors in each cell. At least ``visits`` cells are visited, and more until they hold
    ``least`` vectors or none is left.
    """
    rows, columns = np.argsort(-first, kind="stable").tolist(), np.argsort(-second, kind="stable").tolist()
    a, b = (-first[rows]).tolist(), (-second[columns]).tolist()
    counts = sizes.tolist()
    bits, reached = [0] * len(rows), [0] * (len(rows) + 1)
    heap = [(a[0] + b[0], 0, 0)]
    while heap and (visits > 0 or least > 0):
        _, i, j = heappop(heap)
        bits[rows[i]] |= 1 << columns[j]
        visits -= 1
        least -= counts[rows[i]][columns[j]]
        # ``reached`` holds how far each row was visited. A pair may follow once the pairs
        # before it in its row and in its column were.
        reached[i] = j + 1
        if j + 1 < len(b) and (i == 0 or reached[i - 1] > j + 1):
            heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if i + 1 < len(a) and reached[i + 1] == j:
            heappush(heap, (a[i + 1] + b[j], i + 1, j))
    return np.array(bits, dtype=np.uint64)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (as doubles) of vectors that can be compared: neither null nor
    zero, and without null or non-finite components. Of rows with the same vec_id, the one
    with the smallest vector stays."""
    own = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", own.alias("embedding"))
            .filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def _matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _candidates(ids: np.ndarray, k: int, *columns: np.ndarray) -> list[np.ndarray]:
    """The rows that can be among some query's ``k`` best: of equal vectors (the last column),
    those with the smallest ids. One more than ``k``, as a query doesn't find itself."""
    order = np.argsort(ids)
    same = np.unique(columns[-1][order], axis=0, return_inverse=True)[1].ravel()
    order, same = order[np.argsort(same, kind="stable")], np.sort(same)
    keep = order[np.arange(len(same)) - np.searchsorted(same, same) <= k]
    return [c[keep] for c in (ids, *columns)]


def _best(ids: np.ndarray, queries: np.ndarray, may: np.ndarray, others: np.ndarray, vectors: np.ndarray,
          k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """query_id, vec_id and score of each query's ``k`` best among the vectors it may see."""
    rough = np.where(may & (ids[:, None] != others), queries @ vectors.T, -np.inf)
    if len(others) > k:
        least = -np.partition(-rough, k - 1, axis=1)[:, k - 1:k]
        # The margin covers rounding, which depends on a vector's place in the matrix.
        rough[rough < least - 1e-9 * (1 + np.abs(least))] = -np.inf
    q, v = np.nonzero(rough > -np.inf)
    steps = [slice(i, i + PAIRS_AT_ONCE) for i in range(0, len(q), PAIRS_AT_ONCE)]
    scores = np.concatenate([np.zeros(0), *((queries[q[s]] * vectors[v[s]]).sum(axis=1) for s in steps)])
    order = np.lexsort((others[v], -scores, q))
    q, v, scores = q[order], v[order], scores[order]
    near = np.arange(len(q)) - np.searchsorted(q, q) < k
    return ids[q[near]], others[v[near]], scores[near]


def nearest(vectors: DataFrame, is_query: Column, k: int = NEAREST, recall: float = RECALL) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` nearest others found for each query.

    ``vectors`` has vec_id and embedding; other columns are not read. Queries are the rows
    for which ``is_query``, an expression of vec_id, holds; candidates are all others. Score
    is the inner product in double precision, and ties go to the smaller vec_id. A query
    gets ``k`` rows, or all candidates if they are fewer. Vectors that are null, zero or
    not finite take no part, nor do those of another length than most of the sample;
    rows that repeat a vec_id count once. An empty table gives no rows.
    """
    table = materialize(usable(vectors), "vectors")
    spark = vectors.sparkSession
    rows = [r[0] for r in table.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").collect()]
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lengths = [len(r) for r in rows]
    dims = max(set(lengths), key=lambda n: (lengths.count(n), n))
    index = fit(np.array([r for r in rows if len(r) == dims]), k, recall)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = index.cells(_matrix(batch["embedding"], dims))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["embedding"], *(pa.array(c, pa.int32()) for c in cells)],
                                             names=["vec_id", "embedding", "list", "place"])

    entries = materialize(table.filter(F.size("embedding") == dims).mapInArrow(
        assign, "vec_id long, embedding array<double>, list int, place int"), "entries")
    sizes = np.zeros((CENTROIDS, CENTROIDS), dtype=np.int64)
    for r in entries.groupBy("list", "place").count().collect():
        sizes[r["list"], r["place"]] = r["count"]
    # A long list is cut into pieces, so that none fills a task.
    pieces = [max(1, -(-int(n) // PIECE)) for n in sizes.sum(axis=1)]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The lists that each query visits, with the visited cells of each."""
        for batch in batches:
            halves = index.split(_matrix(batch["embedding"], dims))
            first, second = (h @ c.T for h, c in zip(halves, index.halves))
            bits = np.array([visited(a, b, sizes, index.visits, k + 1) for a, b in zip(first, second)]).reshape(-1, CENTROIDS)
            query, lists = np.nonzero(bits)
            cells = bits[query, lists].view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["vec_id"].take(pa.array(query)), batch["embedding"].take(pa.array(query)),
                                              pa.array(lists, pa.int32()), pa.array(cells)],
                                             names=["vec_id", "embedding", "list", "cells"])

    queries = entries.filter(is_query)
    parts = max(1, -(-queries.count() // QUERIES))
    number = F.element_at(F.array(*map(F.lit, pieces)), F.col("list") + 1)
    by_hash = lambda count: F.pmod(F.xxhash64("vec_id"), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), (count - 1).cast("int")))
    shelved = entries.withColumn("piece", by_hash(number)).withColumn("part", every(F.lit(parts)))
    routed = (queries.select("vec_id", "embedding").repartition(spark.sparkContext.defaultParallelism)
              .mapInArrow(route, "vec_id long, embedding array<double>, list int, cells long")
              .withColumn("part", by_hash(F.lit(parts))).withColumn("piece", every(number)))

    def compare(queries: pa.Table, found: pa.Table) -> pa.Table:
        """The best of one piece for each query that visits its list."""
        results = []
        if queries.num_rows and found.num_rows:
            others, places, vectors = _candidates(found["vec_id"].to_numpy(), k, found["place"].to_numpy().astype(np.uint64),
                                                  _matrix(found["embedding"], dims))
            for at in range(0, queries.num_rows, QUERIES_AT_ONCE):
                some = queries.slice(at, QUERIES_AT_ONCE)
                may = (some["cells"].to_numpy().view(np.uint64)[:, None] >> places) & np.uint64(1) > 0
                results.append(_best(some["vec_id"].to_numpy(), _matrix(some["embedding"], dims), may, others, vectors, k))
        columns = [np.concatenate(c) for c in zip(*results)] if results else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "vec_id", "score"])

    best = (routed.groupBy("list", "piece", "part").cogroup(shelved.groupBy("list", "piece", "part")).applyInArrow(compare, SCORES))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def indexed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest others found for every twentieth embedding."""
    return nearest(common.read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
