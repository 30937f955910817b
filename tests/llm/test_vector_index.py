import heapq
import math

import numpy as np
from pyspark.sql import functions as F

from venuetally.llm import vector_index as V

SCHEMA = "vec_id long, embedding array<float>, score string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)


def brute_force(rows, step, k):
    """The exact nearest others of every query, by plain sums."""
    good = [(i, np.array(v, dtype=np.float32).astype(float)) for i, v in rows
            if v and None not in v and all(map(math.isfinite, v)) and any(v)]
    best = {}
    for q, a in good:
        if q % step == 0:
            scores = [(-float((a * b).sum()), i) for i, b in good if i != q and len(a) == len(b)]
            best[q] = [(i, -s) for s, i in heapq.nsmallest(k, scores)]
    return best


def found(rows):
    result = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        result.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(result[r.query_id])
    return result


def test_recall_on_vectors_without_clusters(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 32))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = found(V.nearest(table(spark, rows), F.col("vec_id") % 20 == 0).collect())
    want = brute_force(rows, 20, V.NEAREST)
    assert got.keys() == want.keys() and all(len(v) == V.NEAREST for v in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits / (len(want) * V.NEAREST) >= 0.9
    scores = {(q, i): s for q in want for i, s in want[q]}
    assert all(math.isclose(s, scores[q, i]) for q in got for i, s in got[q] if (q, i) in scores)


def test_only_some_cells_are_visited():
    rng = np.random.default_rng(4)
    groups = rng.normal(size=(50, 16)) * 5
    sample = np.repeat(groups, 60, axis=0) + rng.normal(size=(3000, 16))
    index = V.fit(sample)
    assert 0 < index.visits < V.CENTROIDS ** 2 / 10


def test_cells_are_visited_in_the_order_of_their_sums():
    rng = np.random.default_rng(6)
    sizes = rng.integers(0, 3, size=(V.CENTROIDS, V.CENTROIDS))
    for visits, least in ((1, 0), (37, 5), (400, 0), (3, 500), (10 ** 6, 0), (1, 10 ** 6)):
        a, b = rng.normal(size=(2, V.CENTROIDS))
        bits = V.visited(a, b, sizes, visits, least)
        got = {(i, j) for i in range(V.CENTROIDS) for j in range(V.CENTROIDS) if int(bits[i]) >> j & 1}
        order = sorted(np.ndindex(sizes.shape), key=lambda c: -(a[c[0]] + b[c[1]]))
        held = np.cumsum([sizes[c] for c in order])
        enough = int(np.searchsorted(held, least)) + 1 if least else 0
        assert got == set(order[:max(visits, enough)])


def test_equal_vectors_small_tables_and_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(900, None), (920, []), (940, [0.0, 0.0]), (960, [1.0, None]), (980, [nan, 1.0]), (1000, [inf, 1.0]), (1020, [1.0, 2.0, 3.0])]
    rows = [(i, [0.6, 0.8]) for i in range(200)] + [(300 + i, [0.1 * i, -1.0]) for i in range(30)]
    got = found(V.nearest(table(spark, rows + odd), F.col("vec_id") % 20 == 0).collect())
    want = brute_force(rows, 20, V.NEAREST)
    copies = {q: v for q, v in want.items() if q < 200}
    assert {q: [i for i, _ in got[q]] for q in copies} == {q: [i for i, _ in v] for q, v in copies.items()}
    assert got.keys() == want.keys()
    few = rows[195:205]
    few_got = found(V.nearest(table(spark, few + few), F.col("vec_id") % 20 == 0).collect())
    assert {q: [i for i, _ in v] for q, v in few_got.items()} == {
        q: [i for i, _ in v] for q, v in brute_force(few, 20, V.NEAREST).items()}
    assert V.nearest(table(spark, odd), F.col("vec_id") % 20 == 0).count() <= 1
    assert V.nearest(table(spark, rows).limit(0), F.col("vec_id") % 20 == 0).count() == 0
