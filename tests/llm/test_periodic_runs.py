import random

from pyspark.sql import functions as F

from venuetally.llm import periodic_runs as P


def brute_force(words, repeats=P.LEAST_REPEATS):
    """Every maximal stretch of each period, without those of a smaller period."""
    found = set()
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            smaller = any(words[start:start + length - p] == words[start + p:start + length] for p in range(1, period))
            if length >= max(P.LEAST_WORDS, repeats * period) and not smaller:
                found.add((start, length, period))
            at = max(at, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_text(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        part = rng.choices("abcd"[:rng.randint(1, 4)], k=rng.randint(1, 6))
        words += (part * rng.randint(1, 9))[:rng.randint(1, 45)]
    return words


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(5)
    for repeats in (2, 3, 4):
        for _ in range(150):
            texts = [made_up_text(rng) for _ in range(rng.randint(1, 4))]
            got = P.runs_of([[w.encode() for w in t] for t in texts], repeats)
            assert got == [brute_force(t, repeats) for t in texts], texts


def test_rows_of_all_kinds(spark):
    long = " ".join(f"w{i % 50000}" for i in range(200_000))
    texts = [None, "", " \t\n", "one", "la " * 6, "la " * 5, "a b c " * 4 + "a", "x y " * 4, "x y " * 4, long, "é\x1cé " * 8]
    docs = spark.createDataFrame([(i, t, "kept", "old") for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, runs string")
    rows = {r.doc_id: r for r in P.find_runs(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = [w for w in (text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        runs = brute_force(words) if i != 9 else [(0, 200_000, 50_000)]
        kept = [w for k, w in enumerate(words) if not any(s + p <= k < s + n for s, n, p in runs)]
        assert (rows[i].n_words, [tuple(r) for r in rows[i].runs]) == (len(words), runs)
        assert rows[i].collapsed == " ".join(kept) and rows[i].source == "kept" and rows[i].text == text
    assert P.find_runs(docs.limit(0)).count() == 0


def test_one_word_repeated_many_times(spark):
    docs = spark.range(1).select(F.repeat(F.lit("no "), 300_000).alias("text"))
    row = P.find_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(0, 300_000, 1)] and row.collapsed == "no"
