"""Exact nearest vectors by inner product, with bounds from segment statistics.

A vector cut into segments has a mean and a deviation for each. The distance of
two vectors is at least the distance of these statistics, scaled by the segment
length, so an inner product is at most that of the scaled statistics. The bound is
computed for few long segments first and for more, shorter ones then; only vectors
that may still enter a query's best are compared in full.

Queries and candidates meet in blocks: every block of queries passes all blocks
of candidates, so nothing but blocks is ever held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuetally.llm import common
from venuetally.session import materialize

BEST = 5
SCALE = 256

# Segments of a vector at each resolution, coarse to fine.
SEGMENTS = (2, 8, 16)

# Whole numbers up to this are exact in double precision.
EXACT = 2.0 ** 53
LONG = (-(1 << 63), (1 << 63) - 1)

BLOCK = "block string, dims int, ids binary, vectors binary"
SCORES = "query_id long, vec_id long, score long"


def blocks(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding) as blocks of vectors of one length, each
    component x as floor(256 * x). Null, empty and non-finite vectors are left out."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_dims: dict[int, list] = {}
            for i, v in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist()):
                if i is not None and v and None not in v and np.isfinite(v).all():
                    by_dims.setdefault(len(v), []).append((i, v))
            rows = []
            for dims, found in by_dims.items():
                ids = np.array([i for i, _ in found], dtype=np.int64)
                matrix = np.floor(SCALE * np.array([v for _, v in found], dtype=np.float64))
                rows.append((f"{dims}:{ids.min()}:{ids.max()}:{len(ids)}", dims, ids.tobytes(), matrix.tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int32(), pa.binary(), pa.binary()))],
                    names=["block", "dims", "ids", "vectors"])

    return vectors.select("vec_id", "embedding").mapInArrow(pack, BLOCK)


def statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, scaled by the segment
    length, so that their inner products bound those of the vectors."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    return np.hstack([np.sqrt(p.shape[1]) * f(p, axis=1)[:, None] for p in parts for f in (np.mean, np.std)])


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors; beyond a long, the nearest long."""
    most = np.linalg.norm(a, axis=1).max(initial=0) * np.linalg.norm(b, axis=1).max(initial=0)
    if most < EXACT:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, *LONG).astype(np.int64)


class Best:
    """The best ``k`` of the candidates seen so far for each of a block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.bounds = [statistics(vectors, s) for s in SEGMENTS]
        self.least = np.full(len(ids), LONG[0])
        self.found = np.zeros((3, 0), dtype=np.int64)  # query's place, candidate, score

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare the queries with a block of candidates."""
        queries, rows = np.arange(len(self.ids)), np.arange(len(ids))
        for bound, segments in zip(self.bounds, SEGMENTS):
            most = bound[queries] @ statistics(vectors[rows], segments).T
            # The margin covers the rounding of the statistics.
            may = most * (1 + 1e-9 * np.sign(most)) + 1 >= self.least[queries, None]
            queries, rows = queries[may.any(axis=1)], rows[may.any(axis=0)]
        scores = inner_products(self.vectors[queries], vectors[rows])
        q, c = np.nonzero((scores >= self.least[queries, None]) & (self.ids[queries, None] != ids[rows]))
        new = np.array([queries[q], ids[rows][c], scores[q, c]])
        self.found, place = self._cut(np.hstack([self.found, new]))
        last = place == self.k - 1
        self.least[self.found[0][last]] = self.found[2][last]

    def _cut(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` of each query, in order, with their places. A vec_id
        that occurs more than once counts with its best score."""
        found = found[:, np.lexsort((~found[2], found[1], found[0]))]
        again = (found[:2, 1:] == found[:2, :-1]).all(axis=0)
        found = found[:, np.append(np.ones(min(1, found.shape[1]), dtype=bool), ~again)]
        found = found[:, np.lexsort((found[1], ~found[2], found[0]))]
        place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        return found[:, place < self.k], place[place < self.k]

    def rows(self) -> pa.RecordBatch:
        place, ids, scores = self.found
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.ids[place], ids, scores)],
                                          names=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: Column, k: int = BEST) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's ``k`` best others.

    Queries are the rows of ``vectors`` (vec_id, embedding) for which
    ``is_query`` holds; a vector is compared with those of its own length. Ties
    go to the smaller vec_id. Rows with the same vec_id count as one vector,
    with the best of their scores.
    """
    spark = vectors.sparkSession
    candidates = materialize(blocks(vectors).repartition(spark.sparkContext.defaultParallelism), "candidates")
    queries = materialize(blocks(vectors.filter(is_query)), "queries").select(
        "block", F.col("dims").alias("query_dims"), F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    # Blocks of queries against blocks of candidates; for each query block, the
    # candidate blocks of a task come one after another.
    pairs = (queries.hint("shuffle_replicate_nl").crossJoin(candidates.drop("block"))
             .filter("query_dims = dims"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, best = None, None
        for batch in batches:
            for r in range(batch.num_rows):
                row = {c: batch.column(c)[r] for c in batch.schema.names}
                dims = row["dims"].as_py()
                read = lambda ids, matrix: (np.frombuffer(row[ids].as_py(), dtype=np.int64),
                                            np.frombuffer(row[matrix].as_py()).reshape(-1, dims))
                if row["block"].as_py() != name:
                    if best:
                        yield best.rows()
                    name, best = row["block"].as_py(), Best(*read("query_ids", "query_vectors"), k)
                best.add(*read("ids", "vectors"))
        if best:
            yield best.rows()

    best = pairs.mapInArrow(search, SCORES).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best others for every fiftieth embedding."""
    return nearest(common.read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
