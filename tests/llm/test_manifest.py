import hashlib
import random

from pyspark.sql import functions as F

from venuetally.llm import manifest as M


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """Root and, for each leaf, the digests beside its path, level by level."""
    level, beside, place = list(leaves), [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for leaf, at in enumerate(place):
            first = at // 3 * 3
            beside[leaf] += [d for i, d in enumerate(level[first:first + 3], first) if i != at]
        place = [at // 3 for at in place]
        level = [digest("".join(level[i:i + 3])) for i in range(0, len(level), 3)]
    return level[0], beside


def expected(rows):
    """(subroot, root, digests beside the path) of each (group, key, leaf)."""
    groups = sorted({r[0] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for g in groups}
    trees = {g: tree([r[2] for r in members[g]]) for g in groups}
    root, above = tree([trees[g][0] for g in groups])
    return {r: (trees[g][0], root, trees[g][1][i] + above[n])
            for n, g in enumerate(groups) for i, r in enumerate(members[g])}


def check(spark, rows):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "source string, doc_id long, leaf string, proof string")
    found = M.manifest(docs, "source", "doc_id").withColumn("folded", M.folded(F.col("leaf"), F.col("proof"))).collect()
    want = expected(rows)
    assert len(found) == len(rows)
    for r in found:
        subroot, root, beside = want[r.source, r.doc_id, r.leaf]
        assert (r.subroot, r.root, r.folded) == (subroot, root, root)
        assert "".join(r.proof).replace(M.OWN, "") == "".join(beside)


def test_manifest_equals_hashing_level_by_level(spark):
    rng = random.Random(3)
    sizes = {None: 4, "": 1, "a": 3, "é": 10, "z": 28, "hot": 5000}
    rows = [(g, i, digest(f"{g}{i}")) for g, n in sizes.items() for i in range(n)]
    rng.shuffle(rows)
    check(spark, rows)


def test_many_groups_null_keys_and_one_row(spark):
    check(spark, [(f"host{i}", None if i % 3 else i, digest(str(i))) for i in range(2500)])
    check(spark, [(None, None, digest("only"))])


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([("a", 1, digest("a"))] * 5, "source string, doc_id long, leaf string")
    assert M.manifest(docs.limit(0), "source", "doc_id").count() == 0
    again = M.manifest(docs, "source", "doc_id").withColumn("same", M.folded(F.col("leaf"), F.col("proof")) == F.col("root"))
    assert [r.same for r in again.collect()] == [True] * 5


def test_changed_rows_lead_to_another_root(spark):
    docs = spark.range(50).select("id", F.lit("s").alias("source"), F.concat(F.lit("text "), "id").alias("text"))
    rows = docs.withColumn("leaf", M.digest_of(F.col("id"), F.col("text")))
    changed = F.when(F.col("id") == 7, "text 8").otherwise(F.col("text"))
    copies = M.manifest(rows.withColumn("copy", M.digest_of(F.col("id"), changed)), "source", "id")
    wrong = copies.filter(M.folded(F.col("copy"), F.col("proof")) != F.col("root")).collect()
    assert [r.id for r in wrong] == [7]


def test_leaf_digest_states_nulls_and_bytes(spark):
    row = spark.sql("select 12L as n, 'é\n' as t, cast(null as string) as u, '' as e")
    assert row.select(M.digest_of(*(F.col(c) for c in "ntue"))).first()[0] == digest("2:123:é\n-0:")
